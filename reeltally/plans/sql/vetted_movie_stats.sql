WITH suspects AS (
    SELECT user_id FROM by_both
    WINDOW account AS (PARTITION BY user_id)
    QUALIFY count(*) OVER (PARTITION BY user_id, movie_id) >= 10
         OR epoch_us(rated_at) - lag(epoch_us(rated_at), 9) OVER (PARTITION BY user_id ORDER BY rated_at) <= 60000000
         OR (count(*) OVER account >= 10
             AND 10 * count(*) OVER (PARTITION BY user_id, rating) >= 9 * count(*) OVER account)
), votes AS (
    SELECT movie_id, count(*) AS n, sum(rating) AS total,
           first(rating ORDER BY rated_at DESC NULLS LAST, batch_no DESC, rating DESC)
               FILTER (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM suspects)) AS vote
    FROM by_movie GROUP BY user_id, movie_id
)
SELECT movie_id, CAST(sum(n) AS BIGINT) AS rating_count, sum(total) / sum(n) AS avg_rating,
       count(vote) AS vetted_count, avg(vote) AS vetted_avg, vetted_avg - avg_rating AS shift
FROM votes GROUP BY movie_id
