-- uses: rentals_with_copy
WITH spans AS (
    SELECT store_id, rental_date::DATE AS taken, return_date::DATE AS brought, count(*) AS n
    FROM rentals_with_copy GROUP BY ALL
)
SELECT store_id, snapshot_day, coalesce(sum(n) FILTER (taken = snapshot_day), 0)::BIGINT AS checkout_count,
       coalesce(sum(n) FILTER (brought = snapshot_day), 0)::BIGINT AS return_count,
       coalesce(sum(n) FILTER (taken <= snapshot_day AND coalesce(brought > snapshot_day, true)), 0)::BIGINT
           AS out_count
FROM (SELECT store_id,
             unnest(generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS snapshot_day
      FROM stores)
LEFT JOIN spans USING (store_id)
GROUP BY store_id, snapshot_day
