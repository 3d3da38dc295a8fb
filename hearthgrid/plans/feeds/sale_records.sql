-- Every raw sale record with its fields read, and which groups of them are unreadable.
WITH forms AS (
    SELECT ' *[+-]?[0-9]{1,9} *' AS whole, ' *[+-]?[0-9]{1,9}(\.[0-9]+)? *' AS fraction
), fields AS (
    SELECT raw.*,
        string_split(building.bedrooms, ' + ') AS rooms,
        list_transform(rooms, lambda part: if(regexp_full_match(part, whole), trim(part)::INT, NULL)) AS beds,
        if(contains(building.sizeinterior, 'm2'), replace(building.sizeinterior, ' m2', ''),
           replace(building.sizeinterior, ' sqft', '')) AS area_text,
        list_transform(
            [area_text, building.storiestotal, property.priceunformattedvalue, property.address.longitude,
             property.address.latitude],
            lambda text: if(regexp_full_match(text, fraction), trim(text)::DOUBLE, NULL)) AS numbers,
        list_transform([building.bathroomtotal, property.parkingspacetotal],
                       lambda text: if(regexp_full_match(text, whole), trim(text)::INT, NULL)) AS counts,
        if(regexp_full_match(inserteddateutc, '[0-9]+'), try_cast(inserteddateutc AS BIGINT), NULL) AS ticks
    FROM sale_listings AS raw, forms
)
SELECT * EXCLUDE (rooms, beds, area_text, numbers, counts, ticks),
    coalesce(len(rooms) > 2 OR (len(rooms) = 2 AND beds[1] + beds[2] IS NULL), false) AS bad_bedrooms,
    if(rooms IS NULL OR bad_bedrooms, NULL, coalesce(beds[1], 0)) AS bedrooms_above,
    if(rooms IS NULL OR bad_bedrooms, NULL, coalesce(beds[2], 0)) AS bedrooms_below,
    bedrooms_above + bedrooms_below AS bedrooms,
    numbers[1] * if(contains(building.sizeinterior, 'm2'), 10.7639::DOUBLE, 1) AS sq_feet_in,
    numbers[2] AS stories, numbers[3] AS price, numbers[4] AS longitude, numbers[5] AS latitude,
    counts[1] AS bathrooms, counts[2] AS parking_spaces,
    if(regexp_full_match(pricechangedateutc, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d (?i)(AM|PM)')
       AND NOT starts_with(pricechangedateutc, '0000'),
       try_strptime(pricechangedateutc[:19], '%Y-%m-%d %H:%M:%S'), NULL) AS price_change_dt,
    if(ticks < 3155378976000000000, make_timestamp(ticks // 10 - 62135596800000000), NULL) AS mls_insert_dt,
    bad_bedrooms OR (sq_feet_in IS NULL AND coalesce(building.sizeinterior, '') <> '')
        OR (stories IS NULL AND coalesce(building.storiestotal, '') <> '') AS bad_building,
    (price_change_dt IS NULL AND pricechangedateutc IS NOT NULL)
        OR (mls_insert_dt IS NULL AND inserteddateutc IS NOT NULL) AS bad_times,
    (price IS NULL AND coalesce(property.priceunformattedvalue, '') <> '')
        OR (longitude IS NULL AND coalesce(property.address.longitude, '') <> '')
        OR (latitude IS NULL AND coalesce(property.address.latitude, '') <> '')
        OR (bathrooms IS NULL AND coalesce(building.bathroomtotal, '') <> '')
        OR (parking_spaces IS NULL AND coalesce(property.parkingspacetotal, '') <> '') AS bad_numbers,
    CASE WHEN property.type = 'Vacant Land' THEN 'filtered'
         WHEN bad_building OR bad_times OR bad_numbers THEN 'rejected' ELSE 'clean' END AS outcome
FROM fields
