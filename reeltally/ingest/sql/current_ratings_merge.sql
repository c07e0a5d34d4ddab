SELECT user_id, movie_id, rating, rated_at, batch_no FROM by_both
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
     ORDER BY rated_at DESC NULLS LAST, batch_no DESC, rating DESC) = 1
