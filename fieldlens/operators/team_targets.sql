-- DuckDB reference query over the input tables, registered as views under their names.
WITH users AS (
  SELECT user_code, user_name, lower(trim(coalesce(role, ''), ' ' || chr(9) || chr(10) || chr(13) || chr(160))) AS role
  FROM (SELECT trim(user_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS user_code, user_name, role,
               row_number() OVER (PARTITION BY trim(user_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) ORDER BY user_code) AS rn
        FROM app_users)
  WHERE rn = 1),
bsm AS (SELECT DISTINCT trim(bsm_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS bsm_code FROM bsms),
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
SELECT u.user_code, 'own' AS section, 'salesmen' AS source, s.line_no, s.tgt, s.act_cy, s.pct_tgt
FROM users u JOIN salesmen s ON trim(s.salesman_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) = u.user_code WHERE u.role = 'salesman'
UNION ALL
SELECT u.user_code, 'own', 'supervisors', s.line_no, s.tgt, s.act_cy, s.pct_tgt
FROM users u JOIN supervisors s ON trim(s.supervisor_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) = u.user_code WHERE u.role = 'supervisor'
UNION ALL
SELECT u.user_code, 'team', 'salesmen', s.line_no, s.tgt, s.act_cy, s.pct_tgt
FROM users u JOIN salesmen s ON trim(s.assigned_sup, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) = u.user_code WHERE u.role = 'supervisor'
UNION ALL
SELECT u.user_code, 'own', 'bsms', s.line_no, s.tgt, s.act_cy, s.pct_tgt
FROM users u JOIN bsms s ON trim(s.bsm_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) = u.user_code WHERE u.role = 'bsm'
UNION ALL
SELECT u.user_code, 'supervisors', 'supervisors', s.line_no, s.tgt, s.act_cy, s.pct_tgt
FROM users u JOIN supervisors s ON trim(s.assigned_bsm, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) = u.user_code WHERE u.role = 'bsm'
UNION ALL
SELECT u.user_code, 'team', 'salesmen', t.line_no, t.tgt, t.act_cy, t.pct_tgt
FROM users u JOIN bsm_team t ON t.bsm_code = u.user_code WHERE u.role = 'bsm'
