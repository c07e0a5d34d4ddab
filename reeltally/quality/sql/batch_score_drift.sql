WITH bars AS (
    SELECT now.batch_no, floor(rating * 2) AS step,
           count(*) FILTER (scored.batch_no = now.batch_no) AS n,
           sum(rating) FILTER (scored.batch_no = now.batch_no) AS total,
           count(*) FILTER (scored.batch_no < now.batch_no) AS past_n,
           sum(rating) FILTER (scored.batch_no < now.batch_no) AS past_total
    FROM (SELECT DISTINCT batch_no FROM scored) now JOIN scored ON scored.batch_no <= now.batch_no GROUP BY 1, 2
), gaps AS (
    SELECT *, abs(n / sum(n) OVER batch - past_n / nullif(sum(past_n) OVER batch, 0)) AS gap
    FROM bars WINDOW batch AS (PARTITION BY batch_no)
)
SELECT batch_no, CAST(sum(n) AS BIGINT) AS rating_count, sum(total) / sum(n) AS avg_rating,
       avg_rating - sum(past_total) / sum(past_n) AS mean_shift, sum(gap) / 2 AS moved_share
FROM gaps GROUP BY batch_no
