WITH stats AS (
    SELECT code, band, movie_id, sum(rating) / count(*) AS audience_avg
    FROM by_both JOIN people USING (user_id) GROUP BY ALL HAVING count(*) >= 5
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY audience_avg DESC, movie_id) AS INTEGER) AS place,
       movie_id, audience_avg
FROM people JOIN stats USING (code, band) ANTI JOIN by_both USING (user_id, movie_id)
QUALIFY place <= 5
