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
mrows AS (
  SELECT CAST(row_number() OVER (ORDER BY line_no) AS BIGINT) AS id,
         trim(supervisor_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS supervisor_code, trim(salesman_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS salesman_code,
         branch_manager, trim(route_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS route_code, trim(customer_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS customer_code,
         customer, sector, customer_class, region, branch, brand, product_group, sub_brand,
         product, date, l3s, l6s, ach_cy, ach_ly, act_cy, act_ly
  FROM master_extract)
SELECT CAST(row_number() OVER (ORDER BY m.date NULLS FIRST, m.brand NULLS FIRST,
                               m.product NULLS FIRST, m.id) AS INTEGER) AS pos, m.*
FROM mrows m, users u
WHERE u.user_code = 'BM01' AND m.customer_code = 'K0000001' AND (
      u.role = 'management'
   OR (u.role = 'salesman' AND m.salesman_code = u.user_code)
   OR (u.role IN ('supervisor', 'bsm')
       AND m.salesman_code IN (SELECT salesman_code FROM bridge WHERE user_code = u.user_code))
   OR (u.role = 'bsm' AND m.supervisor_code = u.user_code))
