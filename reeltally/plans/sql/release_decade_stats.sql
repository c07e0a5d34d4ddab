SELECT CASE WHEN regexp_full_match(right(title, 6), '\([0-9]{4}\)') THEN left(right(title, 5), 3) || '0s'
            ELSE 'unknown' END AS decade,
       band AS age_band, count(DISTINCT movie_id) AS movie_count, count(*) AS rating_count, avg(rating) AS avg_rating
FROM by_both JOIN people USING (user_id) JOIN catalog USING (movie_id)
WHERE band IS NOT NULL GROUP BY ALL
