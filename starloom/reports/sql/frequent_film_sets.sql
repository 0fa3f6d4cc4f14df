-- uses: basket_films
WITH RECURSIVE held AS (
    SELECT basket, [film_id] AS ids FROM basket_films
    UNION ALL
    (SELECT h.basket, list_append(ids, film_id) AS grown
     FROM held h JOIN basket_films b ON b.basket = h.basket AND film_id > ids[-1]
     QUALIFY count(*) OVER (PARTITION BY grown) >= 5)
), found AS (
    SELECT ids, count(*) AS basket_count FROM held WHERE len(ids) > 1 GROUP BY ALL
)
SELECT array_to_string(ids, ',') AS film_ids, len(ids)::INT AS film_count, basket_count,
       NOT EXISTS (SELECT 1 FROM found l WHERE len(l.ids) > len(f.ids) AND list_has_all(l.ids, f.ids)) AS maximal
FROM found f
