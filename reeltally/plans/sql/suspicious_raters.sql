WITH marked AS (
    SELECT user_id, count(*) OVER (PARTITION BY user_id, rating) AS same_score,
           count(*) OVER (PARTITION BY user_id, movie_id) AS same_movie,
           epoch_us(rated_at) - lag(epoch_us(rated_at), 9) OVER (PARTITION BY user_id ORDER BY rated_at) AS span
    FROM by_both
)
SELECT user_id, count(*) AS rating_count, count(*) >= 10 AND 10 * max(same_score) >= 9 * count(*) AS one_score,
       coalesce(min(span) <= 60000000, false) AS too_fast, max(same_movie) >= 10 AS repeat_voter
FROM marked GROUP BY user_id HAVING one_score OR too_fast OR repeat_voter
