SELECT breakdown,
       CASE WHEN NOT coalesce(isfinite(rating), false) THEN 'bad_rating'
            WHEN ratings.movie_id IS NULL THEN 'no_movie'
            WHEN breakdown IN ('genre', 'age_band') AND catalog.movie_id IS NULL THEN 'unknown_movie'
            WHEN breakdown IN ('gender', 'age_band') AND people.user_id IS NULL THEN 'unknown_user'
            WHEN breakdown = 'genre' AND ratings.movie_id NOT IN (SELECT movie_id FROM listings) THEN 'no_genre'
            WHEN breakdown = 'gender' AND code IS NULL THEN 'other_gender'
            WHEN breakdown = 'age_band' AND age IS NULL THEN 'no_age'
            ELSE 'counted' END AS outcome,
       count(*) AS row_count, avg(rating) FILTER (isfinite(rating)) AS avg_rating
FROM (SELECT *, unnest(['movie', 'genre', 'gender', 'age_band']) AS breakdown FROM ratings) ratings
LEFT JOIN catalog USING (movie_id) LEFT JOIN people USING (user_id)
GROUP BY 1, 2
