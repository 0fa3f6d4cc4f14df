-- uses: payments_with_copy
SELECT grouping(year, store_id, rating)::INT AS rolled_up, year, store_id, rating, count(*) AS payment_count,
       count(DISTINCT customer_id) AS customer_count, sum(amount)::DECIMAL(18,2) AS revenue
FROM (SELECT year(payment_date)::INT AS year, store_id, customer_id, amount,
             CASE WHEN f.film_id IS NOT NULL THEN coalesce(f.rating, 'G') END AS rating
      FROM payments_with_copy p LEFT JOIN films f ON f.film_id = p.film_id)
GROUP BY CUBE (year, store_id, rating)
HAVING count(*) > 0
