-- uses: rentals_with_copy
SELECT grain, CASE WHEN prefix(grain, 'store') THEN store_id END AS store_id,
       date_trunc(split_part(grain, '_', 2), rental_date)::DATE AS period_start,
       count(*) AS rental_count, count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, unnest(['store_month', 'store_year', 'chain_month', 'chain_year']) AS grain FROM rentals_with_copy)
GROUP BY ALL
