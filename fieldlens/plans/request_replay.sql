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
keyed AS (
  SELECT * FROM (
    SELECT DISTINCT file_name, line_no, trim(customer_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS customer_code,
           trim(salesman_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS salesman_code, trim(product_id, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS product_id,
           trim(supervisor_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS supervisor_code, trim(route_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS route_code,
           l3s, l6s, act_cy, act_ly, ach_cy, ach_ly
    FROM sales_feed)
  WHERE customer_code IS NOT NULL AND salesman_code IS NOT NULL AND product_id IS NOT NULL),
sums AS (
  SELECT customer_code, salesman_code, max(supervisor_code) AS supervisor_code,
         max(route_code) AS route_code, CAST(coalesce(sum(l3s), 0) AS DECIMAL(18,2)) AS total_l3s, CAST(coalesce(sum(l6s), 0) AS DECIMAL(18,2)) AS total_l6s,
         CAST(coalesce(sum(act_cy), 0) AS DECIMAL(18,2)) AS total_cy, CAST(coalesce(sum(act_ly), 0) AS DECIMAL(18,2)) AS total_ly,
         CAST(coalesce(sum(ach_cy), 0) AS DECIMAL(18,2)) AS total_ach_cy, CAST(coalesce(sum(ach_ly), 0) AS DECIMAL(18,2)) AS total_ach_ly,
         count(*) AS cnt, count(act_cy) AS cy_values
  FROM keyed GROUP BY customer_code, salesman_code),
cust AS (
  SELECT customer_code, customer, sector, customer_class, region, branch FROM (
    SELECT trim(customer_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS customer_code, customer, sector, customer_class, region,
           branch, row_number() OVER (PARTITION BY trim(customer_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) ORDER BY customer_code) AS rn
    FROM customers)
  WHERE rn = 1),
names AS (SELECT trim(salesman_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS salesman_code, max(salesman) AS salesman
  FROM salesmen GROUP BY 1),
summary AS (
  SELECT s.customer_code, c.customer, s.salesman_code, n.salesman, s.supervisor_code,
         s.route_code, c.sector, c.customer_class, c.region, c.branch, s.total_l3s, s.total_l6s,
         s.total_cy, s.total_ly, s.total_ach_cy, s.total_ach_ly, s.cnt, CASE WHEN total_ly = 0 THEN 0.0 WHEN cy_values = 0 THEN NULL
            ELSE CAST(total_cy - total_ly AS DOUBLE) / CAST(total_ly AS DOUBLE) * 100 END AS var_pct
  FROM sums s LEFT JOIN cust c ON c.customer_code = s.customer_code
  LEFT JOIN names n ON n.salesman_code = s.salesman_code),
seen AS (
  SELECT DISTINCT user_code, customer_code, salesman_code, total_cy, total_ly, cnt, var_pct FROM (
    SELECT b.user_code, s.* FROM summary s JOIN bridge b ON b.salesman_code = s.salesman_code
    UNION ALL
    SELECT u.user_code, s.* FROM summary s
    JOIN users u ON u.role = 'bsm' AND u.user_code = s.supervisor_code)),
lines AS (
  SELECT * FROM (
    SELECT DISTINCT file_name, line_no, trim(customer_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS customer_code,
           trim(salesman_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS salesman_code, trim(product_id, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS product_id,
           trim(supervisor_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS supervisor_code, act_cy, act_ly
    FROM sales_feed)
  WHERE length(customer_code) <= 50 AND length(salesman_code) <= 50 AND length(product_id) <= 50),
asked AS (
  SELECT request_id, lower(coalesce(action, '')) AS action,
         coalesce(trim(user_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)), '') AS code, coalesce(trim(customer_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)), '') AS customer
  FROM portal_requests),
known AS (SELECT asked.*, users.role FROM asked LEFT JOIN users ON users.user_code = asked.code),
drilled AS (
  SELECT request_id, count(*) AS n, sum(act_cy) AS cy, sum(act_ly) AS ly
  FROM known JOIN lines ON lines.customer_code = known.customer
  WHERE action = 'customerdetail' AND code <> '' AND customer <> '' AND (
    role = 'management' OR (role = 'bsm' AND lines.supervisor_code = code)
    OR (code, salesman_code) IN (SELECT (user_code, salesman_code) FROM bridge))
  GROUP BY request_id),
logins AS (SELECT user_code, count(*) AS n, sum(total_cy) AS cy, sum(total_ly) AS ly
  FROM seen GROUP BY user_code)
SELECT k.request_id,
  CASE WHEN action = 'login' AND code = '' THEN 'Code required'
       WHEN action = 'customerdetail' AND (code = '' OR customer = '') THEN 'code and customer required'
       WHEN action IN ('login', 'customerdetail') AND role IS NULL THEN 'User not found'
       WHEN action IN ('login', 'customerdetail', 'getusers', 'clearcache') THEN 'ok'
       ELSE 'help' END AS outcome,
  CASE WHEN action = 'getusers' OR (action = 'login' AND role = 'management')
       THEN (SELECT count(*) FROM app_users)
       WHEN action = 'login' THEN coalesce(l.n, 0) ELSE coalesce(d.n, 0) END AS item_count,
  CAST(coalesce(CASE WHEN action = 'login' THEN l.cy ELSE d.cy END, 0) AS DECIMAL(18,2)) AS total_cy,
  CAST(coalesce(CASE WHEN action = 'login' THEN l.ly ELSE d.ly END, 0) AS DECIMAL(18,2)) AS total_ly
FROM known k LEFT JOIN drilled d USING (request_id) LEFT JOIN logins l ON l.user_code = k.code
