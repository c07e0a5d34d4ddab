SELECT movie_id, coalesce(title, movie_id) AS title,
       coalesce(avg(rating) FILTER (code = 'M'), 0) AS male_avg,
       coalesce(avg(rating) FILTER (code = 'F'), 0) AS female_avg,
       count(*) FILTER (code = 'M') AS male_count, count(*) FILTER (code = 'F') AS female_count
FROM by_both JOIN people USING (user_id) LEFT JOIN catalog USING (movie_id)
GROUP BY ALL
