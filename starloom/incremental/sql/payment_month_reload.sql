SELECT date_trunc('month', payment_date)::DATE AS month_start,
       count(*) FILTER (last_update < '2026-07-01') AS rows_before,
       coalesce(sum(amount) FILTER (last_update < '2026-07-01'), 0)::DECIMAL(18,2) AS amount_before,
       count(*) AS rows_after, sum(amount)::DECIMAL(18,2) AS amount_after
FROM payments
WHERE last_update < '2026-07-01' OR month_start = '2026-06-01'
GROUP BY ALL
