WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM (SELECT DISTINCT user_id, movie_id FROM by_both)
    QUALIFY size >= 10
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS common_movies,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets a JOIN sets b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
