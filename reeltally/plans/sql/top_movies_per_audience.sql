WITH stats AS (
    SELECT code, band, movie_id, sum(rating) / count(*) AS avg_rating, count(*) AS rating_count
    FROM by_both JOIN people USING (user_id) WHERE code IS NOT NULL AND band IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 5
)
SELECT code AS gender, band AS age_band,
       CAST(row_number() OVER (PARTITION BY code, band ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS place,
       movie_id, title, avg_rating, rating_count
FROM stats LEFT JOIN catalog USING (movie_id)
QUALIFY place <= 10
