WITH counted AS (
    SELECT CAST(date_trunc('week', rating_day) AS DATE) - back AS period_start, movie_id,
           count(*) AS rating_count, avg(rating) AS avg_rating
    FROM (SELECT *, unnest([0, 7, 14, 21]) AS back FROM by_movie WHERE rated_at IS NOT NULL) GROUP BY ALL
)
SELECT period_start,
       CAST(row_number() OVER (PARTITION BY period_start ORDER BY rating_count DESC, movie_id) AS INTEGER) AS place,
       movie_id, rating_count, avg_rating
FROM counted QUALIFY place <= 10
