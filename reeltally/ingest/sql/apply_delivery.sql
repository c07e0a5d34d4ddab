WITH shapes AS (
    SELECT input, file_name,
           CASE WHEN f[2] IN ('M', 'm', 'F', 'f') THEN 'users' WHEN regexp_matches(line, '\([0-9]{4}\)') THEN 'movies'
                WHEN regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') THEN 'ratings' END AS shape,
           count(*) FILTER (line <> '') AS n
    FROM split_lines GROUP BY ALL
),
held_back AS (SELECT input, file_name FROM shapes GROUP BY ALL HAVING 2 * max(n) FILTER (shape <> input) > sum(n)),
new_movies AS (
    FROM file_movies ANTI JOIN (FROM held_back WHERE input = 'movies') USING (file_name)
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title DESC, genres DESC) = 1
),
new_users AS (
    FROM file_users ANTI JOIN (FROM held_back WHERE input = 'users') USING (file_name)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY gender DESC, age DESC NULLS LAST) = 1
),
side_ratings AS (
    SELECT unnest(['before', 'after']) AS side, user_id, movie_id, rating FROM by_movie
    UNION ALL
    SELECT 'after', user_id, movie_id, rating
    FROM file_ratings ANTI JOIN (FROM held_back WHERE input = 'ratings') USING (file_name)
),
side_movies AS (
    SELECT 'before' AS side, movie_id, genres FROM catalog
    UNION ALL
    SELECT 'after', movie_id, coalesce(new_movies.genres, catalog.genres)
    FROM catalog FULL JOIN new_movies USING (movie_id)
),
side_users AS (
    SELECT 'before' AS side, user_id, gender, age FROM people
    UNION ALL
    SELECT 'after', user_id, coalesce(nullif(new_users.gender, ''), people.gender), coalesce(new_users.age, people.age)
    FROM people FULL JOIN new_users USING (user_id)
),
counted AS (
    FROM (SELECT side, 'genre' AS report, unnest(genres) AS subject, 'all' AS audience, rating
          FROM side_ratings JOIN side_movies USING (side, movie_id)) WHERE subject <> ''
    UNION ALL
    SELECT side, 'gender', movie_id, upper(gender), rating
    FROM side_ratings JOIN side_users USING (side, user_id) WHERE gender IN ('M', 'm', 'F', 'f')
    UNION ALL
    SELECT side, 'age', movie_id,
           CASE WHEN age < 18 THEN '0-18' WHEN age < 35 THEN '18-35' WHEN age < 50 THEN '35-50' ELSE '50+' END, rating
    FROM side_ratings JOIN side_users USING (side, user_id) JOIN side_movies USING (side, movie_id)
    WHERE age IS NOT NULL
)
SELECT report, subject, audience,
       count(*) FILTER (side = 'before') AS count_before,
       coalesce(avg(rating) FILTER (side = 'before'), 0) AS avg_before,
       count(*) FILTER (side = 'after') AS count_after,
       coalesce(avg(rating) FILTER (side = 'after'), 0) AS avg_after
FROM counted GROUP BY ALL
