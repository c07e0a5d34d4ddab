SELECT user_id, bool_or(people.user_id IS NOT NULL) AS listed, count(rating) AS rating_count,
       count(DISTINCT movie_id) AS movie_count, count(DISTINCT rating_day) AS active_days,
       avg(rating) AS avg_rating, stddev_samp(rating) AS stddev_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM people FULL JOIN by_user USING (user_id) GROUP BY 1
