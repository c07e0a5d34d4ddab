SELECT movie_id, title,
       coalesce(avg(rating) FILTER (band = '0-18'), 0) AS avg_0_18,
       coalesce(avg(rating) FILTER (band = '18-35'), 0) AS avg_18_35,
       coalesce(avg(rating) FILTER (band = '35-50'), 0) AS avg_35_50,
       coalesce(avg(rating) FILTER (band = '50+'), 0) AS avg_50_plus,
       count(band) AS rating_count
FROM catalog LEFT JOIN (SELECT * FROM by_both JOIN people USING (user_id)) USING (movie_id)
GROUP BY ALL
