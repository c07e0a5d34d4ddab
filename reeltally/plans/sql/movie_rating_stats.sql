SELECT movie_id, title, sum(cents) / (100 * count(cents)) AS avg_rating, count(cents) AS rating_count
FROM by_movie FULL JOIN catalog USING (movie_id)
GROUP BY ALL
