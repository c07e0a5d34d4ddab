WITH RECURSIVE labels(pass, user_id, movie_id, label) AS (
    SELECT DISTINCT 0, user_id, movie_id, movie_id FROM by_both
    UNION ALL
    SELECT pass + 1, user_id, movie_id, lower_label
    FROM (SELECT *, least(min(label) OVER (PARTITION BY user_id), min(label) OVER (PARTITION BY movie_id))
         AS lower_label
          FROM labels)
    QUALIFY bool_or(lower_label < label) OVER ()
)
SELECT DISTINCT movie_id, label AS component_id,
       count(DISTINCT movie_id) OVER (PARTITION BY label) AS component_movies,
       count(DISTINCT user_id) OVER (PARTITION BY label) AS component_users
FROM labels WHERE pass = (SELECT max(pass) FROM labels)
