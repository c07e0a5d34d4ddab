SELECT 'ratings' AS input, file_name, verdict, count(*) AS line_count FROM rating_verdicts GROUP BY ALL
UNION ALL SELECT 'movies', file_name, verdict, count(*) FROM movie_verdicts GROUP BY ALL
UNION ALL SELECT 'users', file_name, verdict, count(*) FROM user_verdicts GROUP BY ALL
