SELECT user_id, movie_id, rating, rated_at, min(batch_no) AS batch_no
FROM by_both WHERE rated_at IS NOT NULL GROUP BY ALL
