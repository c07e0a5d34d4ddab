WITH RECURSIVE links AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS fan_count FROM likes
), walk(pass, movie_id, fan_count, score) AS (
    SELECT DISTINCT 0, movie_id, fan_count, CAST(1 AS DOUBLE) FROM links
    UNION ALL
    SELECT pass + 1, movie_id, count(*), 0.15 + 0.85 * sum(passed_on)
    FROM (SELECT pass, movie_id, avg(score / walk.fan_count) OVER (PARTITION BY user_id) AS passed_on
          FROM walk JOIN links USING (movie_id) WHERE pass < 10)
    GROUP BY pass, movie_id
)
SELECT movie_id, fan_count, score FROM walk WHERE pass = 10
