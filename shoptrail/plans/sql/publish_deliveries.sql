-- uses: quarantine_bad_actions
SELECT date, count(*) FILTER (faults IS NULL) AS actions,
    count(*) FILTER ('date' IN faults) AS date_faults,
    count(*) FILTER ('session' IN faults) AS session_faults,
    count(*) FILTER ('time' IN faults) AS time_faults,
    count(*) FILTER ('list' IN faults) AS list_faults,
    count(faults) AS faulty_actions,
    20 * faulty_actions <= actions AS published,
    if(published, actions, 0) AS visible_actions
FROM (FROM user_visit_action UNION ALL BY NAME FROM quarantine_bad_actions)
GROUP BY date
