WITH
-- Finite ratings, each also in whole hundredths and with its UTC day and month.
scored AS NOT MATERIALIZED (
    SELECT *,
           CAST(round(TRY_CAST(rating AS DECIMAL(30, 10)), 2) * 100 AS BIGINT) AS cents,
           CAST(make_timestamp(epoch_us(rated_at)) AS DATE) AS rating_day,
           CAST(date_trunc('month', make_timestamp(epoch_us(rated_at))) AS DATE) AS month_start
    FROM ratings WHERE isfinite(rating)
),
by_movie AS (SELECT * FROM scored WHERE movie_id IS NOT NULL),
by_user AS (SELECT * FROM scored WHERE user_id IS NOT NULL),
by_both AS (SELECT * FROM scored WHERE movie_id IS NOT NULL AND user_id IS NOT NULL),
likes AS (SELECT DISTINCT user_id, movie_id FROM by_both WHERE rating >= 4),

-- One row per movie and per user: the greatest, with nulls least, inside lists too.
catalog AS (
    SELECT * FROM movies WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY movie_id
        ORDER BY title DESC NULLS LAST, [coalesce('+' || g, '') FOR g IN genres] DESC NULLS LAST) = 1
),
listings AS (SELECT * FROM (SELECT movie_id, unnest(genres) AS genre FROM catalog) WHERE genre <> ''),
people AS (
    SELECT *,
           CASE WHEN gender IN ('M', 'm') THEN 'M' WHEN gender IN ('F', 'f') THEN 'F' END AS code,
           CASE WHEN age < 18 THEN '0-18' WHEN age < 35 THEN '18-35' WHEN age < 50 THEN '35-50'
                WHEN age >= 50 THEN '50+' END AS band
    FROM users WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY gender DESC NULLS LAST, age DESC NULLS LAST,
                 occupation DESC NULLS LAST, zip_code DESC NULLS LAST) = 1
),

-- The delimited text files, line by line.
trimmed_lines AS NOT MATERIALIZED (
    SELECT input, file_name, regexp_replace(line_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
    FROM (SELECT 'ratings' AS input, * FROM rating_lines
          UNION ALL SELECT 'movies', * FROM movie_lines
          UNION ALL SELECT 'users', * FROM user_lines)
),
split_lines AS NOT MATERIALIZED (
    SELECT *, [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
               FOR x IN string_split(rtrim(line, ','), ',')] AS f
    FROM trimmed_lines
),
rating_verdicts AS (
    SELECT file_name, len(f) AS field_count, f[1] AS user_id, f[2] AS movie_id,
           CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?')
                THEN TRY_CAST(rtrim(f[3], 'dDfF') AS DOUBLE) END AS rating,
           CASE WHEN regexp_full_match(f[4], '[0-9]{1,10}') THEN to_timestamp(TRY_CAST(f[4] AS BIGINT)) END AS rated_at,
           CASE WHEN line = '' THEN 'blank'
                WHEN line LIKE 'userId%' OR line LIKE 'UserID%' THEN 'header'
                WHEN len(f) < 3 THEN 'too_few_fields'
                WHEN isfinite(rating) THEN 'ok' ELSE 'bad_rating' END AS verdict
    FROM split_lines WHERE input = 'ratings'
),
user_verdicts AS (
    SELECT file_name, f[1] AS user_id, f[2] AS gender,
           CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS age,
           nullif(f[4], '') AS occupation, nullif(f[5], '') AS zip_code,
           CASE WHEN line = '' THEN 'blank'
                WHEN line LIKE 'userId%' OR line LIKE 'UserID%' THEN 'header'
                WHEN len(f) < 2 THEN 'too_few_fields'
                WHEN age IS NULL THEN 'no_age' ELSE 'ok' END AS verdict
    FROM split_lines WHERE input = 'users'
),
movie_verdicts AS (
    SELECT file_name, line LIKE '%,%,%' AS has_genre_field, f[1] AS movie_id,
           regexp_replace(regexp_extract(line, CASE WHEN has_genre_field THEN ',(.*),' ELSE ',(.*)' END, 1),
                          '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title,
           [regexp_replace(g, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
            FOR g IN string_split(string_split(line, ',')[-1], '|')
            IF has_genre_field AND regexp_matches(g, '[^\x00-\x20]')] AS genres,
           CASE WHEN line = '' THEN 'blank'
                WHEN line LIKE 'movieId%' OR line LIKE 'MovieID%' THEN 'header'
                WHEN line NOT LIKE '%,%' THEN 'too_few_fields' ELSE 'ok' END AS verdict
    FROM split_lines WHERE input = 'movies'
),
file_ratings AS (
    SELECT *, CAST(round(TRY_CAST(rating AS DECIMAL(30, 10)), 2) * 100 AS BIGINT) AS cents
    FROM rating_verdicts WHERE verdict = 'ok'
),
file_movies AS (SELECT * FROM movie_verdicts WHERE verdict = 'ok'),
file_users AS (SELECT * FROM user_verdicts WHERE verdict IN ('ok', 'no_age')),
file_catalog AS (
    SELECT * FROM file_movies QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title DESC, genres DESC) = 1
),
file_people AS (
    SELECT * FROM file_users
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY gender DESC, age DESC NULLS LAST, occupation DESC NULLS LAST, zip_code DESC NULLS LAST) = 1
),
file_words AS (
    SELECT word, count(*) AS word_count
    FROM (SELECT unnest(regexp_extract_all(line_text, '[^ \t\n\r\f]+')) AS word FROM text_lines) GROUP BY word
)
