-- uses: payments_with_copy
WITH busy AS (
    SELECT store_id, payment_date::DATE AS day, sum(amount) AS revenue
    FROM payments_with_copy
    WHERE year(payment_date) BETWEEN 2005 AND 2026
    GROUP BY ALL
), days AS (
    SELECT store_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM busy
    GROUP BY store_id
), series AS (
    SELECT d.store_id, d.day AS payment_day, coalesce(revenue, 0)::DECIMAL(18,2) AS revenue
    FROM days d LEFT JOIN busy b ON b.store_id IS NOT DISTINCT FROM d.store_id AND b.day = d.day
)
SELECT *, CASE WHEN count(*) OVER week = 7 THEN avg(revenue) OVER week END::DOUBLE AS average_7,
       CASE WHEN count(*) OVER weeks = 28 THEN avg(revenue) OVER weeks END::DOUBLE AS average_28
FROM series
WINDOW week AS (PARTITION BY store_id ORDER BY payment_day ROWS 6 PRECEDING),
       weeks AS (PARTITION BY store_id ORDER BY payment_day ROWS 27 PRECEDING)
