-- DuckDB reference query over the input tables, registered as views under their names.
WITH keyed AS (
  SELECT * FROM (
    SELECT DISTINCT file_name, line_no, trim(customer_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS customer_code,
           trim(salesman_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS salesman_code, trim(product_id, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS product_id,
           trim(supervisor_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS supervisor_code, trim(route_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS route_code,
           l3s, l6s, act_cy, act_ly, ach_cy, ach_ly
    FROM sales_feed)
  WHERE customer_code IS NOT NULL AND salesman_code IS NOT NULL AND product_id IS NOT NULL),
cust AS (
  SELECT customer_code, customer, sector, customer_class, region, branch FROM (
    SELECT trim(customer_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS customer_code, customer, sector, customer_class, region,
           branch, row_number() OVER (PARTITION BY trim(customer_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) ORDER BY customer_code) AS rn
    FROM customers)
  WHERE rn = 1),
names AS (SELECT trim(salesman_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS salesman_code, max(salesman) AS salesman
  FROM salesmen GROUP BY 1)
SELECT k.file_name, k.line_no, k.customer_code, k.salesman_code, c.customer, c.sector,
       c.customer_class, c.region, c.branch, n.salesman
FROM keyed k LEFT JOIN cust c ON c.customer_code = k.customer_code
LEFT JOIN names n ON n.salesman_code = k.salesman_code
