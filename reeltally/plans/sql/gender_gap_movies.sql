WITH sides AS (
    SELECT movie_id, code, count(*) AS n, avg(rating) AS mean, var_samp(rating) AS spread
    FROM by_both JOIN people USING (user_id) GROUP BY ALL HAVING count(*) >= 5
)
SELECT movie_id, m.n AS male_count, f.n AS female_count, m.mean - f.mean AS gap,
       gap / nullif(sqrt(m.spread / m.n + f.spread / f.n), 0) AS t_value
FROM sides m JOIN sides f USING (movie_id) WHERE m.code = 'M' AND f.code = 'F'
