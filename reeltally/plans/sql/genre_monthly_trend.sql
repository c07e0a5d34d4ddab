WITH monthly AS (
    SELECT genre, month_start, count(*) AS n, sum(rating) AS total
    FROM by_movie JOIN listings USING (movie_id) WHERE rated_at IS NOT NULL GROUP BY ALL
), apart AS (
    SELECT now.*, past.n AS past_n, past.total AS past_total,
           date_diff('month', past.month_start, now.month_start) AS back
    FROM monthly now JOIN monthly past USING (genre)
)
SELECT genre, strftime(month_start, '%Y-%m') AS rating_month, n AS rating_count, total / n AS avg_rating,
       sum(past_total) FILTER (back BETWEEN 0 AND 2) / sum(past_n) FILTER (back BETWEEN 0 AND 2) AS avg_3_months,
       coalesce(max(past_n) FILTER (back = 12), 0) AS count_year_before
FROM apart GROUP BY ALL
