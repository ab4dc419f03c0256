-- DuckDB reference query over the input tables, registered as views under their names.
WITH mrows AS (
  SELECT CAST(row_number() OVER (ORDER BY line_no) AS BIGINT) AS id,
         trim(supervisor_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS supervisor_code, trim(salesman_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS salesman_code,
         branch_manager, trim(route_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS route_code, trim(customer_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS customer_code,
         customer, sector, customer_class, region, branch, brand, product_group, sub_brand,
         product, date, l3s, l6s, ach_cy, ach_ly, act_cy, act_ly
  FROM master_extract)
SELECT * FROM mrows
