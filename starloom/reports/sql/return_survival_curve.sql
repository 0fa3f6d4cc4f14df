-- uses: rentals_with_copy
WITH observed AS (
    SELECT rental_duration, coalesce(return_date <= '2027-01-01', false) AS returned,
           ((epoch_us(CASE WHEN returned THEN return_date ELSE TIMESTAMP '2027-01-01' END) - epoch_us(rental_date))
            // 86400000000)::INT AS days
    FROM rentals_with_copy JOIN films USING (film_id)
    WHERE rental_date < '2027-01-01' AND coalesce(return_date >= rental_date, true)
), counted AS (
    SELECT rental_duration, days AS days_out,
           (sum(count(*)) OVER (PARTITION BY rental_duration ORDER BY days DESC))::BIGINT AS at_risk,
           count(*) FILTER (returned) AS returned_count, count(*) FILTER (NOT returned) AS open_count
    FROM observed
    GROUP BY rental_duration, days
)
SELECT *, product(1 - returned_count / at_risk) OVER (PARTITION BY rental_duration ORDER BY days_out) AS share_still_out
FROM counted
