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
staged AS (
  SELECT file_name, line_no, customer_code, salesman_code, product_id, supervisor_code,
         route_code, day_date, CASE WHEN regexp_full_match(day_date, '\d{4}-\d{2}-\d{2}( 00:00:00)?')
            THEN CAST(try_strptime(substr(day_date, 1, 10), '%Y-%m-%d') AS DATE)
       WHEN regexp_full_match(day_date, '\d{2}/\d{2}/\d{4}')
            THEN CAST(try_strptime(day_date, '%d/%m/%Y') AS DATE) END AS sale_date, ach_cy, ach_ly,
         CASE WHEN starts_with(file_name, 'sales_daily_') THEN coalesce(l3s, CAST(0 AS DECIMAL(18,2))) ELSE l3s END AS l3s,
         CASE WHEN starts_with(file_name, 'sales_daily_') THEN coalesce(l6s, CAST(0 AS DECIMAL(18,2))) ELSE l6s END AS l6s,
         act_cy, act_ly,
         CASE WHEN customer_code IS NULL THEN 'null_customer_code'
              WHEN salesman_code IS NULL THEN 'null_salesman_code'
              WHEN product_id IS NULL THEN 'null_product_id'
              WHEN length(customer_code) > 50 THEN 'too_long:customer_code'
              WHEN length(salesman_code) > 50 THEN 'too_long:salesman_code'
              WHEN length(product_id) > 50 THEN 'too_long:product_id' END AS reason
  FROM (SELECT DISTINCT file_name, line_no, trim(customer_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS customer_code,
               trim(salesman_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS salesman_code, trim(product_id, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS product_id,
               trim(supervisor_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS supervisor_code, trim(route_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS route_code,
               day_date, ach_cy, ach_ly, l3s, l6s, act_cy, act_ly
        FROM sales_feed)),
loaded AS (SELECT * EXCLUDE (reason) FROM staged WHERE reason IS NULL),
cust AS (
  SELECT customer_code, customer, sector, customer_class, region, branch FROM (
    SELECT trim(customer_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS customer_code, customer, sector, customer_class, region,
           branch, row_number() OVER (PARTITION BY trim(customer_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) ORDER BY customer_code) AS rn
    FROM customers)
  WHERE rn = 1),
prod AS (
  SELECT product_id, brand, product_group, sub_brand, product FROM (
    SELECT trim(product_id, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS product_id, brand, product_group, sub_brand, product,
           row_number() OVER (PARTITION BY trim(product_id, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) ORDER BY product_id) AS rn
    FROM products)
  WHERE rn = 1),
seen AS (
  SELECT l.* FROM loaded l, users u
  WHERE u.user_code = 'BM01' AND l.customer_code = 'K0000001' AND (
        u.role = 'management'
     OR (u.role = 'salesman' AND l.salesman_code = u.user_code)
     OR (u.role IN ('supervisor', 'bsm')
         AND l.salesman_code IN (SELECT salesman_code FROM bridge WHERE user_code = u.user_code))
     OR (u.role = 'bsm' AND l.supervisor_code = u.user_code))),
detail AS (
  SELECT CAST(row_number() OVER (ORDER BY s.sale_date NULLS FIRST, p.brand NULLS FIRST,
                                 p.product NULLS FIRST, s.file_name, s.line_no) AS INTEGER) AS pos,
         s.file_name, s.line_no, s.customer_code, c.customer, c.sector, c.customer_class,
         c.region, c.branch, s.salesman_code, s.supervisor_code, s.route_code, p.brand,
         p.product_group, p.sub_brand, p.product, s.day_date AS date, s.l3s, s.l6s, s.ach_cy,
         s.ach_ly, s.act_cy, s.act_ly
  FROM seen s LEFT JOIN cust c ON c.customer_code = s.customer_code
  LEFT JOIN prod p ON p.product_id = s.product_id)
SELECT * FROM detail
