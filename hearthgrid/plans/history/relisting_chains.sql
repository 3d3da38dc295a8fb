WITH RECURSIVE marks AS (
    SELECT DISTINCT id, nullif(mlsnumber, '') AS listing_number,
        nullif(upper(trim(regexp_replace(property.address.addresstext, ' +', ' ', 'g'), ' ')), '') AS street,
        nullif(upper(replace(postalcode, ' ', '')), '') AS postal
    FROM sale_listings WHERE id IS NOT NULL
), links AS (
    SELECT a.id AS one, b.id AS other FROM marks AS a JOIN marks AS b USING (listing_number)
    UNION SELECT a.id, b.id FROM marks AS a JOIN marks AS b USING (street, postal)
), reached AS (
    SELECT id, id AS one FROM marks UNION SELECT id, other FROM reached JOIN links USING (one)
)
SELECT id, min(one) AS home_id, count(*) AS home_ids, min(since) FILTER (one = id) AS first_day,
    min(since) AS home_first_day
FROM reached JOIN (SELECT id AS one, min(scrape_day) AS since FROM sale_listings GROUP BY id) USING (one)
GROUP BY id
