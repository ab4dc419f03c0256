-- DuckDB reference query over the input tables, registered as views under their names.
SELECT CAST(row_number() OVER (ORDER BY line_no) AS BIGINT) AS id, trim(salesman_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS salesman_code, salesman, trim(assigned_sup, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS assigned_sup, route_code, tgt, act_cy, pct_tgt FROM salesmen WHERE trim(salesman_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) IS NOT NULL AND trim(salesman_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) <> '' AND length(trim(salesman_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160))) <= 20
