-- DuckDB reference query over the input tables, registered as views under their names.
WITH keyed AS (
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
  LEFT JOIN names n ON n.salesman_code = s.salesman_code)
SELECT customer_code, customer, salesman_code, salesman, supervisor_code, route_code, sector, customer_class, region, branch, total_l3s, total_l6s, total_cy, total_ly, total_ach_cy, total_ach_ly, cnt, var_pct FROM summary
