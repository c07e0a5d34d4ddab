SELECT movie_id, coalesce(nullif(title, ''), movie_id) AS title,
       sum(cents) / (100 * count(*)) AS avg_rating, count(*) AS rating_count
FROM by_movie LEFT JOIN catalog USING (movie_id)
GROUP BY ALL HAVING count(*) >= 5
ORDER BY avg_rating DESC, movie_id LIMIT 1
