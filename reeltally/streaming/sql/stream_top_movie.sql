WITH batches AS (SELECT DISTINCT batch_no FROM ratings),
qualified AS (
    SELECT batches.batch_no, movie_id, sum(cents) / (100 * count(*)) AS avg_rating, count(*) AS rating_count
    FROM batches JOIN by_movie ON by_movie.batch_no <= batches.batch_no GROUP BY ALL HAVING count(*) >= 5
)
SELECT batch_no, count(movie_id) OVER (PARTITION BY batch_no) AS qualified_movies, movie_id, avg_rating, rating_count
FROM batches LEFT JOIN qualified USING (batch_no)
QUALIFY row_number() OVER (PARTITION BY batch_no ORDER BY avg_rating DESC, movie_id) = 1
