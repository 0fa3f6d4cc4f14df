WITH gaps AS (
    SELECT *, epoch_us(rental_date) - epoch_us(lag(rental_date) OVER own) AS gap
    FROM rentals
    WINDOW own AS (PARTITION BY customer_id ORDER BY rental_date, rental_id)
), numbered AS (
    SELECT *, gap > 30 * 86400000000 AS comes_back,
           1 + count(*) FILTER (comes_back) OVER (PARTITION BY customer_id ORDER BY rental_date) AS spell
    FROM gaps
)
SELECT customer_id, spell::INT AS spell_number, min(rental_date) AS first_rental, max(rental_date) AS last_rental,
       count(*) AS rental_count, (max(gap) FILTER (comes_back) // 86400000000)::INT AS days_away
FROM numbered
GROUP BY ALL
