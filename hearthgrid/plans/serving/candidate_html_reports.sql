-- uses: report_rows
WITH escaped AS (
    SELECT *, list_transform([link, listing_description], lambda text: regexp_replace(
        text.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;'),
        '[\r\n]', ' ', 'g')) AS cells
    FROM report_rows
)
SELECT search_name, report, position, coalesce(mls_id::VARCHAR, rental_id) AS listing_id,
    coalesce('<a href="' || cells[1] || '" target="_blank">' || cells[1] || '</a>', '') AS link_html,
    coalesce(cells[2], '') AS description_html
FROM escaped
