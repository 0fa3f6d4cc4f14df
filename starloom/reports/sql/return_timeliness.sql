-- uses: rentals_with_copy
SELECT store_id, date_trunc('month', rental_date)::DATE AS month_start, count(*) AS rental_count,
       count(*) - count(return_date) AS open_count, count(return_date) AS returned_count,
       count(*) FILTER (days_out > rental_duration) AS late_count,
       sum(greatest(days_out - rental_duration, 0))::BIGINT AS days_late,
       late_count / nullif(returned_count, 0) AS late_rate
FROM rentals_with_copy
LEFT JOIN films USING (film_id)
GROUP BY 1, 2
