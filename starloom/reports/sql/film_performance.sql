-- uses: rentals_with_copy, payments_with_copy
SELECT *, revenue::DOUBLE / nullif(copy_count * (SELECT replacement_cost FROM films c WHERE c.film_id = m.film_id), 0)
          AS payback
FROM (SELECT film_id, title,
             (SELECT count(*) FROM inventory i WHERE i.film_id = f.film_id) AS copy_count,
             (SELECT count(*) FROM rentals_with_copy r WHERE r.film_id = f.film_id) AS rental_count,
             (SELECT avg(days_out) FROM rentals_with_copy r WHERE r.film_id = f.film_id) AS mean_days_out,
             (SELECT coalesce(sum(amount), 0) FROM payments_with_copy p WHERE p.film_id = f.film_id)::DECIMAL(18,2)
                 AS revenue
      FROM films f) m
