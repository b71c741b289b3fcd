-- uses: filter_age, sample_quotas
SELECT session_id, start_time
FROM filter_age JOIN sample_quotas ON day = start_time::DATE AND hour = hour(start_time)
QUALIFY row_number() OVER (PARTITION BY day, hour ORDER BY md5('42:' || session_id)) <= quota
