-- uses: rentals_with_copy
SELECT rental_id, days_out AS rental_duration_days FROM rentals_with_copy
