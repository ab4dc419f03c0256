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
  SELECT DISTINCT file_name, line_no, trim(customer_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS customer_code,
         trim(salesman_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS salesman_code, trim(supervisor_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS supervisor_code,
         act_cy, act_ly
  FROM sales_feed),
seen AS (
  SELECT b.user_code, l.* FROM lines l JOIN bridge b ON b.salesman_code = l.salesman_code
  UNION  -- a line seen for two reasons counts once
  SELECT u.user_code, l.* FROM lines l JOIN users u ON u.role = 'bsm' AND u.user_code = l.supervisor_code),
sums AS (
  SELECT user_code, count(*) AS line_count, count(DISTINCT customer_code) AS customers,
         sum(act_cy) AS cy, sum(act_ly) AS ly
  FROM seen GROUP BY user_code),
targets AS (
  SELECT user_code, role, sum(tgt) AS tgt, sum(act_cy) AS act FROM (
    SELECT trim(salesman_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS user_code, 'salesman' AS role, tgt, act_cy FROM salesmen
    UNION ALL SELECT trim(supervisor_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)), 'supervisor', tgt, act_cy FROM supervisors
    UNION ALL SELECT trim(bsm_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)), 'bsm', tgt, act_cy FROM bsms)
  GROUP BY user_code, role),
joined AS (
  SELECT u.user_code, u.role, CAST(coalesce(t.tgt, 0) AS DECIMAL(18,2)) AS tgt,
         CAST(coalesce(t.act, 0) AS DECIMAL(18,2)) AS tgt_act, coalesce(s.line_count, 0) AS line_count,
         coalesce(s.customers, 0) AS customers, CAST(coalesce(s.cy, 0) AS DECIMAL(18,2)) AS total_cy,
         CAST(coalesce(s.ly, 0) AS DECIMAL(18,2)) AS total_ly
  FROM users u LEFT JOIN targets t ON t.user_code = u.user_code AND t.role = u.role
  LEFT JOIN sums s ON s.user_code = u.user_code
  WHERE u.role IN ('salesman', 'supervisor', 'bsm'))
SELECT user_code, role, tgt, tgt_act,
       CASE WHEN tgt <> 0 THEN CAST(tgt_act AS DOUBLE) / CAST(tgt AS DOUBLE) * 100 END AS tgt_pct,
       line_count, customers, total_cy, total_ly, CASE WHEN total_ly = 0 THEN 0.0 ELSE CAST(total_cy - total_ly AS DOUBLE) / CAST(total_ly AS DOUBLE) * 100 END AS var_pct
FROM joined
