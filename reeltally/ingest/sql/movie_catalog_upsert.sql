SELECT movie_id, coalesce(delivered.title, kept.title) AS title, coalesce(delivered.genres, kept.genres) AS genres,
       CASE WHEN kept.movie_id IS NULL THEN 'inserted' WHEN delivered.movie_id IS NULL THEN 'retained'
            WHEN delivered.title = kept.title AND delivered.genres IS NOT DISTINCT FROM kept.genres THEN 'unchanged'
            ELSE 'updated' END AS action
FROM catalog kept FULL JOIN file_catalog delivered USING (movie_id)
