SELECT genre, avg(rating) AS avg_rating, count(*) AS rating_count,
       concat(genre, chr(9), 'Avg: ', round(CAST(avg_rating AS DECIMAL(30, 12)), 2),
              ' (Count: ', rating_count, ')') AS report_line
FROM file_ratings JOIN (SELECT movie_id, unnest(genres) AS genre FROM file_catalog) USING (movie_id)
GROUP BY genre
