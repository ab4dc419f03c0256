-- DuckDB reference query over the input tables, registered as views under their names.
WITH bsm AS (SELECT DISTINCT trim(bsm_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS bsm_code FROM bsms),
sm AS (SELECT trim(salesman_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS salesman_code, trim(assigned_sup, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS assigned_sup
  FROM salesmen),
sv AS (SELECT trim(supervisor_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS supervisor_code, trim(assigned_bsm, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS assigned_bsm
  FROM supervisors),
team AS (
  SELECT b.bsm_code, sm.salesman_code, 1 AS direct FROM bsm b JOIN sm ON sm.assigned_sup = b.bsm_code
  UNION ALL
  SELECT b.bsm_code, sm.salesman_code, 0 AS direct FROM bsm b
  JOIN sv ON sv.assigned_bsm = b.bsm_code JOIN sm ON sm.assigned_sup = sv.supervisor_code),
lines AS (
  SELECT DISTINCT file_name, line_no, trim(salesman_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS salesman_code,
         trim(supervisor_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS supervisor_code
  FROM sales_feed)
SELECT DISTINCT bsm_code, file_name, line_no FROM (
  SELECT t.bsm_code, l.file_name, l.line_no FROM lines l JOIN team t ON t.salesman_code = l.salesman_code
  UNION ALL
  SELECT b.bsm_code, l.file_name, l.line_no FROM lines l JOIN bsm b ON b.bsm_code = l.supervisor_code)
