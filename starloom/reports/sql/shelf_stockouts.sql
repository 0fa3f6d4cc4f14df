-- uses: copy_states
WITH lent AS (
    SELECT * FROM copy_states JOIN inventory USING (inventory_id) WHERE is_out
), counted AS (
    SELECT t.film_id, t.store_id, time, count(inventory_id) AS copies_out
    FROM (SELECT DISTINCT film_id, store_id, unnest([since, until]) AS time FROM lent) t
    LEFT JOIN lent l ON l.film_id = t.film_id AND l.store_id = t.store_id AND since <= time AND time < until
    GROUP BY ALL
), stretches AS (
    SELECT *, lag(copies_out, 1, 0) OVER shelf AS out_before, epoch_us(lead(time) OVER shelf) - epoch_us(time) AS micros
    FROM counted
    WINDOW shelf AS (PARTITION BY film_id, store_id ORDER BY time)
)
SELECT film_id, store_id, copy_count, coalesce(max(copies_out), 0) AS peak_out,
       coalesce(sum(micros) FILTER (copies_out = copy_count), 0) / 3600000000 AS stockout_hours,
       count(*) FILTER (copies_out = copy_count AND out_before < copy_count) AS stockout_count
FROM (SELECT film_id, store_id, count(*) AS copy_count FROM inventory GROUP BY ALL)
LEFT JOIN stretches USING (film_id, store_id)
GROUP BY film_id, store_id, copy_count
