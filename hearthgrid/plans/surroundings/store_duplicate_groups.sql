-- uses: store_points
WITH RECURSIVE entries AS (
    SELECT *, row_number() OVER (ORDER BY name, store_lon, store_lat) AS entry,
        nullif(upper(trim(regexp_replace(name, '[ \t\r\n]+', ' ', 'g'), ' ')), '') AS name_key
    FROM store_points
), links AS (
    SELECT a.entry AS one, b.entry AS other
    FROM entries AS a JOIN entries AS b USING (name_key)
    WHERE 2 * 6371008.7714 * asin(least(1, sqrt(sin(radians(b.store_lat - a.store_lat) / 2) ** 2
        + cos(radians(a.store_lat)) * cos(radians(b.store_lat))
          * sin(radians(b.store_lon - a.store_lon) / 2) ** 2))) <= 50
), reached AS (
    SELECT entry, entry AS one FROM entries
    UNION SELECT entry, other FROM reached JOIN links USING (one)
)
SELECT name_key, count(*) AS entries, avg(store_lon) AS longitude, avg(store_lat) AS latitude
FROM entries JOIN (SELECT entry, min(one) AS shop FROM reached GROUP BY entry) USING (entry)
GROUP BY name_key, shop
