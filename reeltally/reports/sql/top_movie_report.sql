WITH named AS (SELECT movie_id, max(title) AS title FROM file_movies WHERE has_genre_field GROUP BY movie_id),
winner AS (
    SELECT coalesce(nullif(title, ''), movie_id) AS name, sum(cents) / (100 * count(*)) AS mean
    FROM file_ratings LEFT JOIN named USING (movie_id) WHERE field_count >= 4
    GROUP BY movie_id, title HAVING count(*) >= 5 ORDER BY mean DESC, movie_id LIMIT 1
)
SELECT 1 AS line_no, chr(9) || repeat('-', 57) AS report_line
UNION ALL
SELECT 2, 'Summary:' || chr(9) || coalesce(
    (SELECT concat(name, ' is the highest rated movie with an average rating of ',
                   round(CAST(mean AS DECIMAL(30, 12)), 2), ' among movies with at least 5 ratings.') FROM winner),
    'No movie has at least 5 ratings.')
