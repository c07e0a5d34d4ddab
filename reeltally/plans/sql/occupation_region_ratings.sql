SELECT coalesce(nullif(occupation, ''), 'unknown') AS occupation,
       CASE WHEN regexp_matches(zip_code, '^[0-9]{5}') THEN left(zip_code, 1) ELSE 'unknown' END AS zip_region,
       count(DISTINCT user_id) AS user_count, count(DISTINCT user_id) FILTER (rating IS NOT NULL) AS rater_count,
       count(rating) AS rating_count, avg(rating) AS avg_rating
FROM people LEFT JOIN by_user USING (user_id) GROUP BY 1, 2
