SELECT film_id, name AS stored_name,
       regexp_replace(name, '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g') AS language
FROM films
LEFT JOIN lookup_names ON kind = 'language' AND lookup_id = language_id
