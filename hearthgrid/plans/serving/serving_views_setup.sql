-- uses: current_listings, report_rows
WITH objects AS (
    SELECT feed || '_' || part AS object_name, feed AS holds
    FROM (SELECT unnest(['sale', 'rental']) AS feed),
        (SELECT unnest(['current', 'commutes', 'grocery', 'flood', 'wide']) AS part)
    UNION ALL
    SELECT unnest(['commuter', 'compact', 'premium', 'rental']) || '_candidates' AS view_name, view_name
), contents AS (
    SELECT feed AS holds, listing_id FROM current_listings
    UNION ALL
    SELECT search_name || '_candidates', coalesce(mls_id::VARCHAR, rental_id) FROM report_rows WHERE report = 'full'
)
SELECT object_name, count(listing_id) AS row_count, min(listing_id) AS least_id, max(listing_id) AS greatest_id
FROM objects LEFT JOIN contents USING (holds)
GROUP BY ALL
