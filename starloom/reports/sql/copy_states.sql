-- The stretches of 2026 between the checkouts and returns of each copy, and whether it was out in them.
WITH times AS (
    SELECT DISTINCT inventory_id, least(greatest(time, TIMESTAMP '2026-01-01'), TIMESTAMP '2027-01-01') AS time
    FROM (SELECT inventory_id, unnest([rental_date, return_date, TIMESTAMP '2027-01-01']) AS time FROM rentals)
)
SELECT inventory_id, time AS since, lead(time) OVER (PARTITION BY inventory_id ORDER BY time) AS until,
       EXISTS (SELECT 1 FROM rentals r
               WHERE r.inventory_id = t.inventory_id AND rental_date <= time AND coalesce(return_date > time, true))
           AS is_out
FROM times t
QUALIFY until IS NOT NULL
