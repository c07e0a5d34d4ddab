WITH combinations AS (
    SELECT DISTINCT movie_id, a.genre AS genre_a, b.genre AS genre_b
    FROM listings a JOIN listings b USING (movie_id) WHERE a.genre < b.genre
)
SELECT genre_a, genre_b, count(DISTINCT movie_id) AS movie_count, count(rating) AS rating_count,
       avg(rating) AS avg_rating
FROM combinations LEFT JOIN by_movie USING (movie_id) GROUP BY ALL
