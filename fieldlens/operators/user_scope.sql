-- DuckDB reference query over the input tables, registered as views under their names.
WITH users AS (
  SELECT user_code, user_name, lower(trim(coalesce(role, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(160))) AS role
  FROM (SELECT trim(user_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS user_code, user_name, role,
               row_number() OVER (PARTITION BY trim(user_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) ORDER BY user_code) AS rn
        FROM app_users)
  WHERE rn = 1),
sm AS (SELECT trim(salesman_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS salesman_code, trim(assigned_sup, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS assigned_sup
  FROM salesmen),
sv AS (SELECT trim(supervisor_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS supervisor_code, trim(assigned_bsm, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS assigned_bsm
  FROM supervisors),
bridge AS (
  SELECT DISTINCT user_code, salesman_code FROM (
    SELECT user_code, user_code AS salesman_code FROM users WHERE role = 'salesman'
    UNION ALL
    SELECT u.user_code, sm.salesman_code FROM users u JOIN sm ON sm.assigned_sup = u.user_code
    WHERE u.role IN ('supervisor', 'bsm')
    UNION ALL
    SELECT u.user_code, sm.salesman_code FROM users u
    JOIN sv ON sv.assigned_bsm = u.user_code JOIN sm ON sm.assigned_sup = sv.supervisor_code
    WHERE u.role = 'bsm')),
lines AS (
  SELECT DISTINCT file_name, line_no, trim(salesman_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS salesman_code,
         trim(supervisor_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS supervisor_code
  FROM sales_feed)
SELECT DISTINCT user_code, file_name, line_no FROM (
  SELECT b.user_code, l.file_name, l.line_no FROM lines l JOIN bridge b ON b.salesman_code = l.salesman_code
  UNION ALL
  SELECT u.user_code, l.file_name, l.line_no FROM lines l
  JOIN users u ON u.role = 'bsm' AND u.user_code = l.supervisor_code
  UNION ALL
  SELECT u.user_code, l.file_name, l.line_no FROM lines l CROSS JOIN users u
  WHERE u.role = 'management')
