WITH means AS (
    SELECT movie_id, coalesce(title, movie_id) AS title,
           coalesce(avg(rating) FILTER (gender IN ('M', 'm')), 0) AS male_avg,
           coalesce(avg(rating) FILTER (gender IN ('F', 'f')), 0) AS female_avg
    FROM file_ratings JOIN file_people USING (user_id) LEFT JOIN file_catalog USING (movie_id) GROUP BY 1, 2
)
SELECT *, concat(title, chr(9), 'Male: ', round(CAST(male_avg AS DECIMAL(30, 12)), 2),
                 ', Female: ', round(CAST(female_avg AS DECIMAL(30, 12)), 2)) AS report_line
FROM means
