WITH ranked AS (
    SELECT month_start, movie_id, count(DISTINCT user_id) AS rater_count,
           row_number() OVER (PARTITION BY month_start ORDER BY count(DISTINCT user_id) DESC, movie_id) AS place
    FROM by_both WHERE rated_at IS NOT NULL GROUP BY month_start, movie_id
)
SELECT strftime(now.month_start, '%Y-%m') AS rating_month, CAST(now.place AS INTEGER) AS place, now.movie_id, title,
       now.rater_count, past.place AS previous_place
FROM ranked now
LEFT JOIN catalog ON catalog.movie_id = now.movie_id
LEFT JOIN ranked past ON past.movie_id = now.movie_id AND past.month_start + INTERVAL 1 MONTH = now.month_start
WHERE now.place <= 20
