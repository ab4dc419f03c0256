-- DuckDB reference query over the input tables, registered as views under their names.
SELECT last_date, CAST(DATE '2026-07-01' - last_date AS INTEGER) AS age_days,
       CASE WHEN DATE '2026-07-01' - last_date <= 1 THEN 'fresh' ELSE 'stale' END AS status
FROM (SELECT max(CASE WHEN regexp_full_match(day_date, '\d{4}-\d{2}-\d{2}( 00:00:00)?')
            THEN CAST(try_strptime(substr(day_date, 1, 10), '%Y-%m-%d') AS DATE)
       WHEN regexp_full_match(day_date, '\d{2}/\d{2}/\d{4}')
            THEN CAST(try_strptime(day_date, '%d/%m/%Y') AS DATE) END) AS last_date FROM sales_feed)
WHERE last_date IS NOT NULL
