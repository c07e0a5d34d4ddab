WITH shapes AS (
    SELECT input, file_name,
           CASE WHEN f[2] IN ('M', 'm', 'F', 'f') THEN 'users' WHEN regexp_matches(line, '\([0-9]{4}\)') THEN 'movies'
                WHEN regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') THEN 'ratings' END AS shape,
           count(*) FILTER (line <> '') AS n
    FROM split_lines GROUP BY ALL
)
SELECT input, file_name, CAST(sum(n) AS BIGINT) AS line_count,
       CASE WHEN 2 * max(n) > sum(n) THEN first(shape ORDER BY n DESC) END AS looks_like,
       coalesce(looks_like <> input, false) AS misplaced
FROM shapes GROUP BY input, file_name
