WITH stats AS (
    SELECT movie_id, title, count(*) AS rating_count, sum(rating) / count(*) AS avg_rating,
           (sum(rating) + 5 * (SELECT avg(rating) FROM by_movie)) / (count(*) + 5) AS score
    FROM by_movie LEFT JOIN catalog USING (movie_id) GROUP BY movie_id, title
)
SELECT *, row_number() OVER (ORDER BY score DESC, movie_id) AS place FROM stats
