SELECT user_id, movie_id, rating, rated_at, title, genres, code AS gender, band AS age_band
FROM scored LEFT JOIN catalog USING (movie_id) LEFT JOIN people USING (user_id)
