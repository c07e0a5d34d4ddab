SELECT batch_no, count(*) AS row_count, count(*) - count(user_id) AS no_user, count(*) - count(movie_id) AS no_movie,
       count(*) - count(rated_at) AS no_time, count(*) - count(*) FILTER (isfinite(rating)) AS bad_rating,
       min(rating) FILTER (isfinite(rating)) AS min_rating, max(rating) FILTER (isfinite(rating)) AS max_rating,
       count(*) FILTER (copy_no > 1) AS repeated_rows
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id, rating, rated_at ORDER BY batch_no) AS copy_no
      FROM ratings)
GROUP BY batch_no
