SELECT a.rental_id, b.rental_id AS other_rental_id, a.inventory_id,
       greatest(a.rental_date, b.rental_date) AS overlap_start, least(a.return_date, b.return_date) AS overlap_end,
       a.customer_id = b.customer_id AS same_customer
FROM rentals a
JOIN rentals b ON a.inventory_id = b.inventory_id AND a.rental_id < b.rental_id
WHERE overlap_end IS NULL OR overlap_start < overlap_end
