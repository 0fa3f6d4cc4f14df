SELECT a.address_id, a.address, a.district, c.city, n.name AS country
FROM addresses a
LEFT JOIN cities c USING (city_id)
LEFT JOIN lookup_names n ON n.kind = 'country' AND n.lookup_id = c.country_id
