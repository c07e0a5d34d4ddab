WITH paused AS (
    SELECT *, epoch_us(rated_at) - lag(epoch_us(rated_at)) OVER (PARTITION BY user_id ORDER BY rated_at) AS pause
    FROM by_user WHERE rated_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting FROM paused
)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end,
       count(*) AS rating_count, avg(rating) AS avg_rating
FROM numbered GROUP BY user_id, sitting
