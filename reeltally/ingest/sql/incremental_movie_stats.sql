SELECT movie_id, count(*) FILTER (known) AS count_before, avg(cents) FILTER (known) / 100 AS avg_before,
       count(*) AS count_after, avg(cents) / 100 AS avg_after, count_before < 5 AND count_after >= 5 AS newly_qualified
FROM (SELECT movie_id, cents, true AS known FROM by_movie UNION ALL SELECT movie_id, cents, false FROM file_ratings)
GROUP BY movie_id
