SELECT nullif(found.name, '') AS name, found.geocodes.main.latitude AS latitude,
    found.geocodes.main.longitude AS longitude,
    coalesce(abs(longitude) <= 180 AND abs(latitude) <= 90, false) AS has_point
FROM (SELECT unnest(results) AS found FROM store_responses)
