WITH stats AS (
    SELECT movie_id, count(rating) AS n, sum(rating) AS total
    FROM catalog LEFT JOIN by_movie USING (movie_id) GROUP BY ALL
), grouped AS (
    SELECT *, 1 + 20 * (row_number() OVER (ORDER BY n DESC, movie_id) - 1) // count(*) OVER () AS g FROM stats
)
SELECT CAST(g AS INTEGER) AS popularity_group, count(*) AS movie_count, count(*) FILTER (n >= 5) AS qualified_movies,
       CAST(sum(n) AS BIGINT) AS rating_count, sum(total) / sum(n) AS avg_rating,
       sum(sum(n)) OVER (ORDER BY g) / nullif(sum(sum(n)) OVER (), 0) AS cumulative_share
FROM grouped GROUP BY g
