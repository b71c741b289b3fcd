-- uses: session_user_join
SELECT * FROM session_user_join
WHERE city IN ('Velmorra', 'Oskadrin', 'Thurlevo', 'Brenvakko', 'Port Zelumi')
