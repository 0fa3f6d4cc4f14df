-- uses: rentals_with_copy
SELECT film_id, rental_duration, len(days) AS returned_count, days[(len(days) * 50 + 99) // 100] AS median_days,
       days[(len(days) * 90 + 99) // 100] AS p90_days, days[(len(days) * 99 + 99) // 100] AS p99_days
FROM (SELECT film_id, rental_duration, list(days_out ORDER BY days_out) AS days
      FROM rentals_with_copy JOIN films USING (film_id)
      WHERE return_date IS NOT NULL
      GROUP BY ALL)
