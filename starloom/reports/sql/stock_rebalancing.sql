WITH shelves AS (
    SELECT film_id, store_id, count(DISTINCT inventory_id) AS copy_count,
           count(*) FILTER (year(rental_date) = 2026) AS rental_count
    FROM inventory LEFT JOIN rentals USING (inventory_id)
    GROUP BY ALL
), totals AS (
    SELECT film_id, sum(copy_count) AS copies, nullif(sum(rental_count), 0) AS demand FROM shelves GROUP BY ALL
)
SELECT film_id, store_id, copy_count, rental_count,
       CASE WHEN demand IS NULL THEN copy_count
            ELSE copies * rental_count // demand
                 + (row_number() OVER (PARTITION BY film_id ORDER BY copies * rental_count % demand DESC, store_id)
                    <= copies - sum(copies * rental_count // demand) OVER (PARTITION BY film_id))::INT
       END::BIGINT AS target_count,
       target_count - copy_count AS copies_to_move
FROM shelves
JOIN totals USING (film_id)
