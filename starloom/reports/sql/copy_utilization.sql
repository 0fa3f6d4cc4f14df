-- uses: copy_states
SELECT inventory_id, film_id, store_id, count(*) FILTER (year(rental_date) = 2026) AS rental_count,
       coalesce(hours, 0) AS hours_out, coalesce(hours, 0) / 8760 AS utilization,
       max(rental_date) FILTER (year(rental_date) < 2027) AS last_rented
FROM inventory
LEFT JOIN rentals USING (inventory_id)
LEFT JOIN (SELECT inventory_id, sum(epoch_us(until) - epoch_us(since)) / 3600000000 AS hours
           FROM copy_states WHERE is_out GROUP BY ALL) USING (inventory_id)
GROUP BY inventory_id, film_id, store_id, hours
