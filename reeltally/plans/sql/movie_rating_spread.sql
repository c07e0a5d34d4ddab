SELECT movie_id, count(*) AS rating_count, stddev_samp(rating) AS stddev_rating,
       quantile_cont(rating, 0.25) AS q1_rating, quantile_cont(rating, 0.5) AS median_rating,
       quantile_cont(rating, 0.75) AS q3_rating,
       count(*) FILTER (rating <= 2) / count(*) AS low_share, count(*) FILTER (rating >= 4) / count(*) AS high_share
FROM by_movie GROUP BY movie_id
