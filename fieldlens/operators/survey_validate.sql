-- DuckDB reference query over the input tables, registered as views under their names.
SELECT form_id, reason IS NULL AS valid, reason,
       CAST(len(list_filter(photos, lambda p: coalesce(starts_with(p.mime, 'image/'), false))) AS INTEGER) AS image_count
FROM (SELECT *, CASE WHEN rating IS NULL OR rating < 1 OR rating > 10 THEN 'bad_rating'
                     WHEN len(photos) > 10 THEN 'too_many_photos' END AS reason
      FROM visit_forms)
