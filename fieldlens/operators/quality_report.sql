-- DuckDB reference query over the input tables, registered as views under their names.
WITH q AS (
  SELECT DISTINCT file_name, line_no, trim(customer_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS customer_code, trim(product_id, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS product_id
  FROM sales_feed)
SELECT 'Blank Customer Code' AS "check", CAST(count(*) AS BIGINT) AS count FROM q
WHERE customer_code IS NULL OR customer_code = ''
UNION ALL
SELECT 'No Customer Match', CAST(count(*) AS BIGINT) FROM q
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_code = q.customer_code)
UNION ALL
SELECT 'Blank Product ID', CAST(count(*) AS BIGINT) FROM q WHERE product_id IS NULL OR product_id = ''
UNION ALL
SELECT 'No Product Match', CAST(count(*) AS BIGINT) FROM q
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = q.product_id)
UNION ALL
SELECT 'Blank Customer Name', CAST(count(*) AS BIGINT) FROM customers
WHERE customer IS NULL OR trim(customer, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) = ''
