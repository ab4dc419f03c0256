-- DuckDB reference query over the input tables, registered as views under their names.
WITH heads AS (
  SELECT file_name,
         list_position(list_transform(cells, lambda h: lower(h)), 'customercode') AS pc,
         list_position(list_transform(cells, lambda h: lower(h)), 'customername') AS pn,
         list_position(list_transform(cells, lambda h: lower(h)), 'sales') AS ps
  FROM upload_cells WHERE sheet_no = 1 AND row_no = 1),
datarows AS (
  SELECT u.file_name, u.row_no, u.cells[h.pc] AS code, u.cells[h.pn] AS name, u.cells[h.ps] AS sales
  FROM upload_cells u JOIN heads h ON h.file_name = u.file_name
  WHERE u.sheet_no = 1 AND u.row_no > 1 AND h.pc > 0 AND h.pn > 0 AND h.ps > 0
    AND len(list_filter(u.cells, lambda c: c IS NOT NULL AND c <> '')) > 0),
cleaned AS (
  SELECT file_name, row_no, trim(code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS customer_code, trim(name, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS customer_name,
         coalesce(TRY_CAST(regexp_extract(trim(sales, ' ' || chr(9) || chr(10) || chr(13) || chr(160)), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', 0) AS DOUBLE), 0.0) AS sales
  FROM datarows
  WHERE code IS NOT NULL AND code <> '' AND name IS NOT NULL AND name <> ''
    AND (lower(file_name) LIKE '%.xlsx' OR lower(file_name) LIKE '%.xls'))
SELECT file_name, CAST(row_no AS INTEGER) AS row_no, customer_code, customer_name, sales FROM cleaned
