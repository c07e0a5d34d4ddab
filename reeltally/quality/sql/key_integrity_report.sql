WITH listed AS (
    SELECT 'movies' AS dimension, movie_id AS id, count(*) AS n, count(DISTINCT (title, genres)) AS variants
    FROM movies GROUP BY ALL
    UNION ALL
    SELECT 'users', user_id, count(*), count(DISTINCT (gender, age, occupation, zip_code)) FROM users GROUP BY ALL
), used AS (
    SELECT 'movies' AS dimension, movie_id AS id, count(*) AS n FROM ratings GROUP BY ALL
    UNION ALL SELECT 'users', user_id, count(*) FROM ratings GROUP BY ALL
), problems AS (
    SELECT dimension, id,
           unnest([CASE WHEN listed.n IS NULL THEN 'unknown' END, CASE WHEN used.n IS NULL THEN 'unused' END,
                   CASE WHEN listed.n > 1 AND variants = 1 THEN 'repeated' END,
                   CASE WHEN variants > 1 THEN 'conflicting' END]) AS problem,
           coalesce(listed.n, 0) AS dimension_rows, coalesce(used.n, 0) AS rating_rows
    FROM listed FULL JOIN used USING (dimension, id)
)
SELECT * FROM problems WHERE id IS NOT NULL AND problem IS NOT NULL
