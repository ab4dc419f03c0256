-- DuckDB reference query over the input tables, registered as views under their names.
SELECT l.file_name, l.line_no, l.product_id
FROM (SELECT DISTINCT file_name, line_no, trim(product_id, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS product_id FROM sales_feed) l
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
