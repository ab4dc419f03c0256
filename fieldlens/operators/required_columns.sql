-- DuckDB reference query over the input tables, registered as views under their names.
SELECT file_name,
       list_filter(['CustomerCode', 'CustomerName', 'Sales'],
                   lambda n: NOT list_contains(list_transform(cells, lambda h: lower(h)), lower(n))) AS missing
FROM upload_cells WHERE sheet_no = 1 AND row_no = 1
