-- DuckDB reference query over the input tables, registered as views under their names.
WITH cand AS (
  SELECT code, name, role FROM (
    SELECT trim(user_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS code, lower(trim(user_name, ' ' || chr(9) || chr(10) || chr(13) || chr(160))) AS name, role,
           row_number() OVER (PARTITION BY trim(user_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)), lower(trim(user_name, ' ' || chr(9) || chr(10) || chr(13) || chr(160)))
                              ORDER BY user_code) AS rn
    FROM app_users)
  WHERE rn = 1)
SELECT a.attempt_id,
       CASE WHEN a.user_code IS NULL OR a.user_name IS NULL THEN 'invalid'
            WHEN c.code IS NULL THEN 'invalid'
            WHEN c.role = 'Management' THEN 'granted'
            ELSE 'denied' END AS result
FROM access_attempts a
LEFT JOIN cand c ON c.code = trim(a.user_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AND c.name = lower(trim(a.user_name, ' ' || chr(9) || chr(10) || chr(13) || chr(160)))
