-- DuckDB reference query over the input tables, registered as views under their names.
WITH accepted AS (
  SELECT user_code, user_name, role FROM app_users
  WHERE trim(user_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) IS NOT NULL AND trim(user_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) <> '' AND length(user_code) <= 20
    AND user_name IS NOT NULL AND length(user_name) <= 100 AND role IS NOT NULL AND length(role) <= 50
    AND user_code NOT IN (SELECT user_code FROM app_users GROUP BY 1 HAVING count(*) > 1))
SELECT * FROM accepted
