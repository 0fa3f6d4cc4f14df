-- uses: rentals_with_copy
WITH clerks AS (
    SELECT staff_id, store_id,
           (SELECT count(*) FROM rentals r WHERE r.staff_id = s.staff_id) AS rental_count,
           (SELECT count(*) FROM rentals_with_copy r WHERE r.staff_id = s.staff_id AND r.store_id <> s.store_id)
               AS other_store_count,
           (SELECT count(*) FROM payments p WHERE p.staff_id = s.staff_id) AS payment_count,
           (SELECT coalesce(sum(amount), 0) FROM payments p WHERE p.staff_id = s.staff_id)::DECIMAL(18,2) AS revenue
    FROM staff s
)
SELECT *, rank() OVER (PARTITION BY store_id ORDER BY revenue DESC)::INT AS revenue_rank,
       CASE WHEN sum(revenue) OVER store > 0 THEN revenue::DOUBLE / sum(revenue) OVER store END AS store_share
FROM clerks
WINDOW store AS (PARTITION BY store_id)
