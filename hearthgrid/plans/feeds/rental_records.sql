-- Every raw rental record with its fields read, and whether it is kept.
WITH fields AS (
    SELECT *, ' *[+-]?[0-9]{1,9} *' AS whole, ' *[+-]?[0-9]{1,9}(\.[0-9]+)? *' AS fraction,
        string_split(link, '/')[-1] AS tail,
        regexp_replace(sq_feet, '[a-zA-Z ,.~<>]', '', 'g') AS area_text,
        replace(bedrooms, ' + Den', '') AS bedroom_text,
        list_position(list_transform(range(1, 13), lambda month: lower(monthname(make_date(2001, month, 1)))),
                      lower(regexp_extract(availability, '^([A-Za-z]+) +[0-9]{1,2}$', 1))) AS free_month,
        try_cast('2001-' || free_month || '-' || regexp_extract(availability, '[0-9]+$') AS DATE) AS free_on,
        if(json_valid(utilities_included), utilities_included, NULL) AS utility_json
    FROM rental_listings
)
SELECT *,
    CASE WHEN id IS NULL OR NOT regexp_full_match(tail, '[0-9_]*') OR tail LIKE '%\_%\_%' ESCAPE '\' THEN NULL
         WHEN contains(link, '/') THEN if(contains(tail, '_'), tail, id || '_0') END AS rental_id,
    CASE WHEN availability = 'Immediate' THEN scrape_day
         ELSE make_date(year(scrape_day) + (strftime(free_on, '%m%d') < strftime(scrape_day, '%m%d'))::INT,
                        month(free_on), day(free_on)) END::TIMESTAMP AS available_dt,
    if(sq_feet NOT ILIKE '%plus%' AND area_text <> '0' AND regexp_full_match(area_text, whole),
       area_text::INT::DOUBLE, NULL) AS sq_feet_in,
    CASE WHEN bedroom_text IN ('bachelor', 'none') THEN 0
         WHEN regexp_full_match(bedroom_text, whole) THEN trim(bedroom_text)::INT END AS bedroom_count,
    CASE WHEN bedrooms <> bedroom_text OR den = 'Yes' THEN true WHEN den IN ('No', '') THEN false END AS has_den,
    if(regexp_full_match(baths, fraction), trim(baths)::DOUBLE, NULL) AS bath_count,
    if(regexp_full_match(price, fraction), trim(price)::DOUBLE, NULL) AS rent,
    list_transform(['Electricity', 'Water', 'Heat', 'Internet', 'Cable', 'See Full Description'],
        lambda name: coalesce(if(json_type(utility_json) = 'ARRAY',
                                 list_contains(json_extract_string(utility_json, '$[*]'), name),
                                 contains(utilities_included, name)), false)) AS included,
    (bedroom_count IS NULL AND bedroom_text IS DISTINCT FROM '') OR (has_den IS NULL AND den IS NOT NULL)
        OR (bath_count IS NULL AND coalesce(baths, '') NOT IN ('', 'none')) AS bad_rooms,
    CASE WHEN type IN ('Office Space', 'Parking Spot', 'Storage', 'Shared') OR avdate = 'No Vacancy'
         THEN 'filtered'
         WHEN rental_id IS NULL OR bad_rooms OR (rent IS NULL AND price <> '') THEN 'rejected'
         ELSE 'clean' END AS outcome
FROM fields
