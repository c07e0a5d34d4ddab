WITH bars AS (
    SELECT genre, floor(rating * 2) / 2 AS stars, count(*) AS rating_count
    FROM by_movie JOIN listings USING (movie_id) GROUP BY ALL
)
SELECT *, rating_count / sum(rating_count) OVER (PARTITION BY genre) AS share,
       sum(rating_count) OVER (PARTITION BY genre ORDER BY stars)
           / sum(rating_count) OVER (PARTITION BY genre) AS cumulative_share
FROM bars
