WITH stats AS (
    SELECT user_id, genre, sum(rating) / count(*) AS avg_rating, count(*) AS rating_count
    FROM by_both JOIN listings USING (movie_id) GROUP BY ALL HAVING count(*) >= 5
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY avg_rating DESC, genre) AS INTEGER) AS place,
       genre, avg_rating, rating_count
FROM stats QUALIFY place <= 3
