-- DuckDB reference query over the input tables, registered as views under their names.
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
SELECT 'products', product_id, 'too_long:product' FROM products WHERE length(product) > 200
