-- DuckDB reference query over the input tables, registered as views under their names.
SELECT coalesce(user_code, '') AS user_code, coalesce(user_name, '') AS user_name,
       coalesce(role, '') AS role
FROM app_users
