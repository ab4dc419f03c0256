-- DuckDB reference query over the input tables, registered as views under their names.
WITH bsm AS (SELECT DISTINCT trim(bsm_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS bsm_code FROM bsms),
sv AS (SELECT trim(supervisor_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS supervisor_code, trim(assigned_bsm, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS assigned_bsm
  FROM supervisors),
smr AS (
  SELECT trim(salesman_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS salesman_code, salesman, trim(assigned_sup, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS assigned_sup,
         route_code, tgt, act_cy, pct_tgt, line_no
  FROM salesmen),
bsm_team AS (
  SELECT bsm_code, salesman_code, salesman, assigned_sup, route_code, tgt, act_cy, pct_tgt, line_no
  FROM (
    SELECT *, row_number() OVER (PARTITION BY bsm_code, salesman_code
                                 ORDER BY direct DESC, line_no DESC) AS rn
    FROM (
      SELECT b.bsm_code, 1 AS direct, s.* FROM bsm b JOIN smr s ON s.assigned_sup = b.bsm_code
      UNION ALL
      SELECT b.bsm_code, 0 AS direct, s.* FROM bsm b
      JOIN (SELECT DISTINCT supervisor_code, assigned_bsm FROM sv) v ON v.assigned_bsm = b.bsm_code
      JOIN smr s ON s.assigned_sup = v.supervisor_code))
  WHERE rn = 1)
SELECT * FROM bsm_team
