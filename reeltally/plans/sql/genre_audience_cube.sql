WITH rated AS (
    SELECT user_id, movie_id, rating, coalesce(code, 'other') AS g, coalesce(band, 'unknown') AS b
    FROM by_both JOIN people USING (user_id) JOIN catalog USING (movie_id)
)
SELECT genre, coalesce(g, '') AS gender, coalesce(b, '') AS age_band,
       count(*) AS rating_count, avg(rating) AS avg_rating, count(DISTINCT user_id) AS rater_count
FROM rated JOIN listings USING (movie_id) GROUP BY genre, CUBE (g, b)
UNION ALL
SELECT '', coalesce(g, ''), coalesce(b, ''), count(*), avg(rating), count(DISTINCT user_id)
FROM rated GROUP BY CUBE (g, b) HAVING count(*) > 0
