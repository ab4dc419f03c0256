-- DuckDB reference query over the input tables, registered as views under their names.
WITH users AS (
  SELECT user_code, user_name, lower(trim(coalesce(role, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(160))) AS role
  FROM (SELECT trim(user_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS user_code, user_name, role,
               row_number() OVER (PARTITION BY trim(user_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) ORDER BY user_code) AS rn
        FROM app_users)
  WHERE rn = 1)
SELECT user_code, user_name, role FROM users WHERE user_code = 'BM01'
