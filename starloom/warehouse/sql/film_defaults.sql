SELECT film_id, coalesce(description, '') AS description, coalesce(release_year, 0) AS release_year,
       coalesce(length, 0) AS length, coalesce(rating, 'G') AS rating
FROM films
