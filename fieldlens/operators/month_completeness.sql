-- DuckDB reference query over the input tables, registered as views under their names.
WITH lines AS (
  SELECT file_name, line_no, min(received_at) AS arrived, any_value(act_cy) AS act_cy, any_value(day_date) AS d
  FROM sales_feed
  WHERE length(trim(customer_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160))) <= 50 AND length(trim(salesman_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160))) <= 50
    AND length(trim(product_id, ' ' || chr(9) || chr(10) || chr(13) || chr(160))) <= 50
  GROUP BY ALL),
dated AS (
  SELECT CAST(arrived AS DATE) AS arrival_day, act_cy,
         CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}( 00:00:00)?') THEN try_strptime(substr(d, 1, 10), '%Y-%m-%d')
              WHEN regexp_full_match(d, '\d{2}/\d{2}/\d{4}') THEN try_strptime(d, '%d/%m/%Y') END AS day
  FROM lines),
days AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, arrival_day, count(*) AS line_count,
         CAST(coalesce(sum(act_cy), 0) AS DECIMAL(18,2)) AS total_cy
  FROM dated WHERE day IS NOT NULL GROUP BY ALL)
SELECT a.month, a.arrival_day, a.line_count, a.total_cy,
       CAST(sum(b.line_count) FILTER (b.arrival_day <= a.arrival_day) AS BIGINT) AS known_lines,
       CAST(sum(b.total_cy) FILTER (b.arrival_day <= a.arrival_day) AS DECIMAL(18,2)) AS known_cy,
       CASE WHEN sum(b.total_cy) <> 0
            THEN CAST(sum(b.total_cy) FILTER (b.arrival_day <= a.arrival_day) AS DOUBLE)
                 / CAST(sum(b.total_cy) AS DOUBLE) * 100 END AS known_pct
FROM days a JOIN days b ON b.month = a.month GROUP BY ALL
