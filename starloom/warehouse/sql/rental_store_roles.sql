-- uses: rentals_with_copy
SELECT rental_id, r.store_id AS owner_store_id, manager_staff_id AS owner_manager_id, clerk.store_id AS clerk_store_id
FROM rentals_with_copy r
LEFT JOIN stores USING (store_id)
LEFT JOIN staff clerk USING (staff_id)
