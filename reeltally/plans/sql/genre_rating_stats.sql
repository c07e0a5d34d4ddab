SELECT genre, avg(rating) AS avg_rating, count(*) AS rating_count
FROM by_movie JOIN listings USING (movie_id) GROUP BY genre
