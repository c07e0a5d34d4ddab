WITH named AS (SELECT movie_id, max(title) AS title FROM file_movies WHERE has_genre_field GROUP BY movie_id)
SELECT movie_id, title, sum(cents) / (100 * count(cents)) AS avg_rating, count(cents) AS rating_count,
       concat(title, ': ', chr(9), chr(9), 'AverageRating: ',
              coalesce(CAST(round(CAST(avg_rating AS DECIMAL(30, 12)), 2) AS VARCHAR), 'NaN'),
              ' (Total ratings: ', rating_count, ')') AS report_line
FROM (SELECT * FROM file_ratings WHERE field_count >= 4) FULL JOIN named USING (movie_id)
GROUP BY 1, 2
