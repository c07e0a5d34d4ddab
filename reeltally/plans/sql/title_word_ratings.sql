WITH uses AS (
    SELECT movie_id, word, count(*) AS times
    FROM (SELECT movie_id, unnest(regexp_extract_all(title, '[^ \t\n\r\f]+')) AS word FROM catalog) GROUP BY ALL
), stats AS (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM by_movie GROUP BY movie_id)
SELECT word, CAST(sum(times) AS BIGINT) AS word_count, count(*) AS movie_count,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS rating_count, sum(total) / sum(n) AS avg_rating
FROM uses LEFT JOIN stats USING (movie_id) GROUP BY word
