WITH votes AS (
    SELECT movie_id, first(rating ORDER BY rated_at DESC NULLS LAST, batch_no DESC, rating DESC) AS vote
    FROM by_both GROUP BY user_id, movie_id
)
SELECT movie_id, count(*) AS voter_count, avg(vote) AS avg_rating FROM votes GROUP BY movie_id
