WITH visits AS (
    SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM (SELECT DISTINCT customer_id, date_trunc('month', rental_date)::DATE AS month
          FROM rentals WHERE year(rental_date) BETWEEN 2005 AND 2026)
), cells AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, DATE '2026-12-01')))::INT AS months_since
    FROM visits
    GROUP BY cohort_month
)
SELECT c.cohort_month, months_since, cohort_size, count(customer_id) AS active_count,
       count(customer_id) / cohort_size AS retention
FROM cells c
LEFT JOIN visits v ON v.cohort_month = c.cohort_month AND date_diff('month', v.cohort_month, month) = months_since
GROUP BY 1, 2, 3
