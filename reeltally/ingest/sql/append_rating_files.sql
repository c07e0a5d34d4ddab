SELECT coalesce(strftime(make_timestamp(epoch_us(rated_at)), '%Y-%m'), 'unknown') AS rating_month,
       count(*) FILTER (NOT added) AS stored_rows, count(*) FILTER (added) AS added_rows,
       avg(rating) FILTER (isfinite(rating)) AS avg_rating
FROM (SELECT rating, rated_at, false AS added FROM ratings UNION ALL SELECT rating, rated_at, true FROM file_ratings)
GROUP BY 1
