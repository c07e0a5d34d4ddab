WITH RECURSIVE
everyone AS (SELECT count(DISTINCT user_id) AS n FROM likes),
popular AS (
    SELECT * FROM likes QUALIFY count(*) OVER (PARTITION BY movie_id) >= (SELECT greatest(5, n / 200) FROM everyone)
),
held(user_id, movie_ids) AS (
    SELECT user_id, [movie_id] FROM popular
    UNION ALL
    SELECT user_id, list_append(movie_ids, movie_id) FROM held JOIN popular USING (user_id)
    WHERE movie_id > movie_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY movie_ids, movie_id) >= (SELECT greatest(5, n / 200) FROM everyone)
)
SELECT movie_ids, CAST(len(movie_ids) AS INTEGER) AS set_size, count(*) AS user_count,
       count(*) / (SELECT n FROM everyone) AS support
FROM held WHERE len(movie_ids) > 1 GROUP BY movie_ids
