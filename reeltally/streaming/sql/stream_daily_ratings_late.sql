WITH cutoffs AS (
    SELECT batch_no,
           make_timestamp(max(max(epoch_us(rated_at))) OVER lower_batches) - INTERVAL 7 DAY AS cutoff
    FROM scored GROUP BY batch_no
    WINDOW lower_batches AS (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), marked AS (
    SELECT rating_day, rating, coalesce(rating_day + INTERVAL 1 DAY <= cutoff, false) AS late
    FROM scored JOIN cutoffs USING (batch_no) WHERE rated_at IS NOT NULL
)
SELECT rating_day, count(*) FILTER (NOT late) AS rating_count, avg(rating) FILTER (NOT late) AS avg_rating,
       count(*) FILTER (late) AS late_count
FROM marked GROUP BY rating_day
