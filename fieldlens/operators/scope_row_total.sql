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
m AS (
  SELECT trim(customer_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS customer_code, trim(salesman_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS salesman_code,
         trim(supervisor_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS supervisor_code, trim(route_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS route_code,
         customer, sector, customer_class, l3s, l6s, act_cy, act_ly, ach_cy, ach_ly
  FROM master_extract),
vis AS (
  SELECT b.user_code, m.* FROM m JOIN bridge b ON b.salesman_code = m.salesman_code
  UNION ALL
  SELECT u.user_code, m.* FROM m JOIN users u ON u.role = 'bsm' AND u.user_code = m.supervisor_code
  WHERE NOT EXISTS (SELECT 1 FROM bridge b WHERE b.user_code = u.user_code
                    AND b.salesman_code = m.salesman_code)),
agg AS (
  SELECT user_code, customer_code, max(customer) AS customer, max(salesman_code) AS salesman_code,
         max(route_code) AS route_code, max(sector) AS sector, max(customer_class) AS customer_class,
         coalesce(sum(l3s), 0) AS l3s, coalesce(sum(l6s), 0) AS l6s,
         coalesce(sum(act_cy), 0) AS cy, coalesce(sum(act_ly), 0) AS ly,
         coalesce(sum(ach_cy), 0) AS acy, coalesce(sum(ach_ly), 0) AS aly, count(*) AS cnt
  FROM vis GROUP BY user_code, customer_code),
scoped AS (
  SELECT user_code, customer_code, customer, salesman_code, route_code, sector, customer_class,
         CAST(l3s AS DOUBLE) AS total_l3s, CAST(l6s AS DOUBLE) AS total_l6s,
         CAST(cy AS DOUBLE) AS total_cy, CAST(ly AS DOUBLE) AS total_ly,
         CAST(acy AS DOUBLE) AS total_ach_cy, CAST(aly AS DOUBLE) AS total_ach_ly, cnt,
         CASE WHEN ly = 0 THEN 0.0 ELSE CAST(cy - ly AS DOUBLE) / CAST(ly AS DOUBLE) * 100 END AS var_pct
  FROM agg)
SELECT a.user_code, CAST(count(s.user_code) AS BIGINT) AS customers,
       CAST(coalesce(sum(s.cnt), 0) AS BIGINT) AS line_count
FROM (SELECT DISTINCT trim(user_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS user_code FROM app_users) a
LEFT JOIN scoped s ON s.user_code = a.user_code
GROUP BY a.user_code
