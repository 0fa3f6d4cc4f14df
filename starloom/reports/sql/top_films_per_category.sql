-- uses: rentals_with_copy
SELECT quarter_start, category_id,
       row_number() OVER (PARTITION BY quarter_start, category_id ORDER BY rental_count DESC, film_id)::INT AS place,
       film_id, title, rental_count
FROM (SELECT date_trunc('quarter', rental_date)::DATE AS quarter_start, category_id, film_id, title,
             count(DISTINCT rental_id) AS rental_count
      FROM rentals_with_copy JOIN films USING (film_id) LEFT JOIN film_categories USING (film_id)
      GROUP BY ALL)
QUALIFY place <= 10
