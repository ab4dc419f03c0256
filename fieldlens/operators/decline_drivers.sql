-- DuckDB reference query over the input tables, registered as views under their names.
WITH lines AS (
  SELECT DISTINCT file_name, line_no, trim(customer_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS customer_code,
         trim(salesman_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS salesman_code, trim(product_id, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS product_id, act_cy, act_ly
  FROM sales_feed),
labels AS (
  SELECT trim(product_id, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS product_id, arg_min(struct_pack(b := brand), product_id).b AS brand
  FROM products GROUP BY ALL),
sums AS (
  SELECT customer_code, brand, coalesce(sum(act_cy), 0) AS cy, coalesce(sum(act_ly), 0) AS ly
  FROM lines LEFT JOIN labels USING (product_id)
  WHERE length(customer_code) <= 50 AND length(salesman_code) <= 50 AND length(product_id) <= 50
  GROUP BY ALL),
whole AS (SELECT customer_code, sum(cy - ly) AS change FROM sums GROUP BY ALL HAVING sum(cy) < sum(ly))
SELECT customer_code,
       CAST(row_number() OVER (PARTITION BY customer_code ORDER BY cy - ly, brand NULLS FIRST) AS INT) AS pos,
       brand, CAST(cy AS DECIMAL(18,2)) AS total_cy, CAST(ly AS DECIMAL(18,2)) AS total_ly,
       CAST(cy - ly AS DECIMAL(18,2)) AS change,
       CAST(cy - ly AS DOUBLE) / CAST(whole.change AS DOUBLE) * 100 AS share_pct
FROM sums JOIN whole USING (customer_code)
