WITH RECURSIVE votes AS (
    SELECT user_id, movie_id, avg(rating) AS vote FROM by_both GROUP BY ALL
), scores(pass, movie_id, voter_count, plain_avg, weighted_avg) AS (
    SELECT 1, movie_id, count(*), avg(vote), avg(vote) FROM votes GROUP BY movie_id
    UNION ALL
    SELECT pass + 1, movie_id, count(*), avg(vote), sum(weight * vote) / sum(weight)
    FROM (SELECT pass, movie_id, vote, 1 / (0.5 + avg((vote - weighted_avg) ** 2) OVER (PARTITION BY user_id)) AS weight
          FROM scores JOIN votes USING (movie_id) WHERE pass < 10)
    GROUP BY pass, movie_id
)
SELECT movie_id, voter_count, plain_avg, weighted_avg FROM scores WHERE pass = 10
