WITH RECURSIVE peeled(pass, user_id, movie_id) AS (
    SELECT DISTINCT 0, user_id, movie_id FROM by_both
    UNION ALL
    SELECT pass + 1, user_id, movie_id
    FROM (SELECT *, least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY movie_id)) >= 5 AS stays
          FROM peeled)
    QUALIFY stays AND NOT bool_and(stays) OVER ()
), core AS (
    SELECT user_id, movie_id FROM peeled WHERE pass = (SELECT max(pass) FROM peeled)
    QUALIFY least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY movie_id)) >= 5
)
SELECT movie_id, count(DISTINCT user_id) AS core_raters, count(*) AS rating_count, avg(rating) AS avg_rating
FROM by_both JOIN core USING (user_id, movie_id) GROUP BY movie_id
