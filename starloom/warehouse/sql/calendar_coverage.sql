-- uses: dim_date
SELECT full_date, count(rental_id) AS rental_count
FROM dim_date
LEFT JOIN rentals ON rental_date::DATE = full_date
GROUP BY ALL
