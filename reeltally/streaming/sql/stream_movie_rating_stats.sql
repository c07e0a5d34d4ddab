SELECT movie_id, title, avg(cents) / 100 AS avg_rating, count(*) AS rating_count
FROM by_movie LEFT JOIN catalog USING (movie_id) GROUP BY ALL
