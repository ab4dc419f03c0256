-- DuckDB reference query over the input tables, registered as views under their names.
WITH accepted AS (
  SELECT user_code, user_name, role FROM app_users
  WHERE trim(user_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) IS NOT NULL AND trim(user_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) <> '' AND length(user_code) <= 20
    AND user_name IS NOT NULL AND length(user_name) <= 100 AND role IS NOT NULL AND length(role) <= 50
    AND user_code NOT IN (SELECT user_code FROM app_users GROUP BY 1 HAVING count(*) > 1)),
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
bad AS (
SELECT 'customers' AS table_name, customer_code AS key_value, 'blank_key' AS reason FROM customers WHERE trim(customer_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) IS NULL OR trim(customer_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) = ''
UNION ALL
SELECT 'customers', customer_code, 'duplicate_key' FROM customers WHERE trim(customer_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) IN (SELECT trim(customer_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) FROM customers WHERE trim(customer_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) <> '' GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'customers', customer_code, 'too_long:customer_code' FROM customers WHERE length(customer_code) > 50
UNION ALL
SELECT 'customers', customer_code, 'too_long:customer' FROM customers WHERE length(customer) > 200
UNION ALL
SELECT 'customers', customer_code, 'too_long:sector' FROM customers WHERE length(sector) > 100
UNION ALL
SELECT 'customers', customer_code, 'too_long:customer_class' FROM customers WHERE length(customer_class) > 50
UNION ALL
SELECT 'customers', customer_code, 'too_long:region' FROM customers WHERE length(region) > 100
UNION ALL
SELECT 'customers', customer_code, 'too_long:branch' FROM customers WHERE length(branch) > 100
UNION ALL
SELECT 'products' AS table_name, product_id AS key_value, 'blank_key' AS reason FROM products WHERE trim(product_id, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) IS NULL OR trim(product_id, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) = ''
UNION ALL
SELECT 'products', product_id, 'duplicate_key' FROM products WHERE trim(product_id, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) IN (SELECT trim(product_id, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) FROM products WHERE trim(product_id, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) <> '' GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'products', product_id, 'too_long:product_id' FROM products WHERE length(product_id) > 50
UNION ALL
SELECT 'products', product_id, 'too_long:brand' FROM products WHERE length(brand) > 100
UNION ALL
SELECT 'products', product_id, 'too_long:product_group' FROM products WHERE length(product_group) > 100
UNION ALL
SELECT 'products', product_id, 'too_long:sub_brand' FROM products WHERE length(sub_brand) > 100
UNION ALL
SELECT 'products', product_id, 'too_long:product' FROM products WHERE length(product) > 200)
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM accepted
UNION ALL SELECT 'salesmen', CAST((SELECT count(*) FROM salesmen WHERE trim(salesman_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) IS NOT NULL AND trim(salesman_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) <> '' AND length(trim(salesman_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160))) <= 20) AS BIGINT)
UNION ALL SELECT 'supervisors', CAST((SELECT count(*) FROM supervisors WHERE trim(supervisor_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) IS NOT NULL AND trim(supervisor_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) <> '' AND length(trim(supervisor_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160))) <= 20) AS BIGINT)
UNION ALL SELECT 'bsms', CAST((SELECT count(*) FROM bsms WHERE trim(bsm_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) IS NOT NULL AND trim(bsm_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) <> '' AND length(trim(bsm_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160))) <= 20) AS BIGINT)
UNION ALL SELECT 'master', CAST(count(*) AS BIGINT) FROM master_extract
UNION ALL SELECT 'customers', CAST(count(*) AS BIGINT) FROM customers c
  WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.table_name = 'customers'
                    AND b.key_value IS NOT DISTINCT FROM c.customer_code)
UNION ALL SELECT 'products', CAST(count(*) AS BIGINT) FROM products p
  WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.table_name = 'products'
                    AND b.key_value IS NOT DISTINCT FROM p.product_id)
UNION ALL SELECT 'sales', CAST(count(*) AS BIGINT) FROM loaded
