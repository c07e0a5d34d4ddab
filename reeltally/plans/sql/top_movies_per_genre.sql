WITH stats AS (
    SELECT movie_id, title, sum(rating) / count(*) AS avg_rating, count(*) AS rating_count
    FROM by_movie JOIN catalog USING (movie_id) GROUP BY ALL HAVING count(*) >= 5
)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS place,
       stats.*
FROM stats JOIN (SELECT DISTINCT * FROM listings) USING (movie_id)
QUALIFY place <= 10
