WITH neighbours AS (
    SELECT a.movie_id, b.movie_id AS neighbour, count(*) AS overlap
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id HAVING count(*) >= 5
    QUALIFY row_number() OVER (PARTITION BY a.movie_id ORDER BY count(*) DESC, b.movie_id) <= 20
), candidates AS (
    SELECT user_id, neighbour AS movie_id, CAST(sum(overlap) AS BIGINT) AS score
    FROM likes JOIN neighbours USING (movie_id) GROUP BY user_id, neighbour
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS INTEGER) AS place,
       movie_id, score
FROM candidates ANTI JOIN by_both USING (user_id, movie_id)
QUALIFY place <= 10
