SELECT movie_id, coalesce(code, 'other') AS gender, coalesce(band, 'unknown') AS age_band,
       count(*) AS rating_count, avg(rating) AS avg_rating
FROM by_both JOIN people USING (user_id) GROUP BY 1, 2, 3
