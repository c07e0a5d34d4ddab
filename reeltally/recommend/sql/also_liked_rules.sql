WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS fans, (SELECT count(DISTINCT user_id) FROM likes) AS everyone
    FROM likes
)
SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS both_count, count(*) / a.fans AS confidence,
       count(*) * a.everyone / (a.fans * b.fans) AS lift
FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
GROUP BY a.movie_id, b.movie_id, a.fans, b.fans, a.everyone
HAVING count(*) >= 5 AND count(*) * a.everyone > a.fans * b.fans
