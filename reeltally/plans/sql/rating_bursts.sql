WITH daily AS (
    SELECT movie_id, rating_day, count(*) AS n, sum(rating) AS total
    FROM by_movie WHERE rated_at IS NOT NULL GROUP BY ALL
)
SELECT now.movie_id, now.rating_day, now.n AS day_count, now.total / now.n AS day_avg,
       CAST(coalesce(sum(past.n), 0) AS BIGINT) AS prior_count, sum(past.total) / sum(past.n) AS prior_avg
FROM (SELECT * FROM daily WHERE n >= 20) now
LEFT JOIN daily past ON past.movie_id = now.movie_id AND now.rating_day - past.rating_day BETWEEN 1 AND 28
GROUP BY ALL HAVING 28 * day_count > 5 * prior_count
