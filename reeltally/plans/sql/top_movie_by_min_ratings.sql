WITH stats AS (
    SELECT movie_id, coalesce(nullif(title, ''), movie_id) AS title,
           sum(cents) / (100 * count(*)) AS avg_rating, count(*) AS rating_count
    FROM by_movie LEFT JOIN catalog USING (movie_id) GROUP BY ALL
)
SELECT min_ratings, stats.*
FROM (VALUES (1), (5), (50), (500), (5000), (500000)) levels(min_ratings)
LEFT JOIN stats ON rating_count >= min_ratings
QUALIFY row_number() OVER (PARTITION BY min_ratings ORDER BY avg_rating DESC, movie_id) = 1
