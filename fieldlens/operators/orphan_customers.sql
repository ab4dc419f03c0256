-- DuckDB reference query over the input tables, registered as views under their names.
SELECT l.file_name, l.line_no, l.customer_code
FROM (SELECT DISTINCT file_name, line_no, trim(customer_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS customer_code FROM sales_feed) l
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_code = l.customer_code)
