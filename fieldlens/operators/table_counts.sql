-- DuckDB reference query over the input tables, registered as views under their names.
SELECT 'app_users' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM app_users
UNION ALL
SELECT 'salesmen' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM salesmen
UNION ALL
SELECT 'supervisors' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM supervisors
UNION ALL
SELECT 'bsms' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM bsms
UNION ALL
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customers
UNION ALL
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM products
UNION ALL
SELECT 'sales_feed' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM sales_feed
UNION ALL
SELECT 'master_extract' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM master_extract
UNION ALL
SELECT 'survey_feed' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM survey_feed
UNION ALL
SELECT 'visit_forms' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM visit_forms
UNION ALL
SELECT 'upload_cells' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM upload_cells
UNION ALL
SELECT 'access_attempts' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM access_attempts
