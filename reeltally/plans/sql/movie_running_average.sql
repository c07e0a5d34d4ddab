WITH running AS (
    SELECT movie_id, rating_day, count(*) AS day_count, CAST(sum(count(*)) OVER so_far AS BIGINT) AS running_count,
           sum(sum(rating)) OVER so_far / sum(count(*)) OVER so_far AS running_avg
    FROM by_movie WHERE rated_at IS NOT NULL GROUP BY movie_id, rating_day
    WINDOW so_far AS (PARTITION BY movie_id ORDER BY rating_day)
)
SELECT *, rating_day IS NOT DISTINCT FROM
          min(rating_day) FILTER (running_count >= 5) OVER (PARTITION BY movie_id) AS reached_minimum
FROM running
