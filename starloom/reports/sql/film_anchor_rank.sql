-- uses: film_pairs
WITH RECURSIVE nodes AS (
    SELECT film_id, count(*) AS neighbour_count, sum(together_count) AS weight, count(*) OVER () AS n
    FROM film_pairs
    GROUP BY film_id
), scores AS (
    SELECT 0 AS iteration, film_id, 1::DOUBLE / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, other_film_id, 0.15::DOUBLE / n + 0.85 * sum(score * together_count / weight)
    FROM scores JOIN nodes USING (film_id) JOIN film_pairs USING (film_id)
    WHERE iteration < 20
    GROUP BY iteration, other_film_id, n
)
SELECT film_id, neighbour_count, score FROM scores JOIN nodes USING (film_id) WHERE iteration = 20
