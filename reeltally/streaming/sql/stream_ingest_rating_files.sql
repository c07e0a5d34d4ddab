SELECT file_name, count(*) FILTER (verdict = 'ok') AS loaded_rows,
       count(*) FILTER (verdict <> 'ok') AS quarantined_lines,
       avg(rating) FILTER (verdict = 'ok') AS avg_rating, max(rated_at) FILTER (verdict = 'ok') AS last_rated_at
FROM rating_verdicts WHERE verdict NOT IN ('blank', 'header') GROUP BY file_name
