WITH cells AS (
    SELECT movie_id, count(*) AS n, sum(rating) AS total,
           sum(count(*)) OVER (PARTITION BY code, band) / sum(count(*)) OVER () AS share
    FROM by_both JOIN people USING (user_id) WHERE code IS NOT NULL AND band IS NOT NULL
    GROUP BY movie_id, code, band
)
SELECT movie_id, CAST(sum(n) AS BIGINT) AS rating_count, sum(total) / sum(n) AS avg_rating,
       sum(share * total / n) / sum(share) AS balanced_avg, sum(share) AS coverage
FROM cells GROUP BY movie_id
