-- uses: sale_current_load, rental_current_load
WITH listings AS (
    SELECT feed, listing_id, list_transform(
        regexp_extract_all(coalesce(listing_description, ''), '[\pL\p{Nd}]+'), lambda word: lower(word)) AS words
    FROM (SELECT 'sale' AS feed, mls_id::VARCHAR AS listing_id, listing_description FROM sale_current_load
        UNION ALL SELECT 'rental', rental_id, listing_description FROM rental_current_load)
), wishes AS (
    SELECT keywords, unnest(regexp_extract_all(lower(keywords), '\pL+')) AS word
    FROM unnest(['yard fruit trees', 'quiet sunny balcony', 'CAFÉ, transit', 'first month free']) AS t(keywords)
), counts AS (
    SELECT *, len(list_filter(words, lambda one: one = word)) AS uses FROM listings, wishes
), terms AS (
    SELECT *,
        ln(1 + (count(*) OVER feeds - count_if(uses > 0) OVER feeds + 0.5) / (count_if(uses > 0) OVER feeds + 0.5))
        * 2.2 * uses / (uses + 1.2 * (0.25 + 0.75 * len(words) / avg(len(words)) OVER feeds)) AS term
    FROM counts WINDOW feeds AS (PARTITION BY keywords, word, feed)
)
SELECT keywords, feed, listing_id,
    row_number() OVER (PARTITION BY keywords, feed ORDER BY round(sum(term), 6) DESC, listing_id) AS position,
    count(*)::INT AS matched_words, sum(term) AS score
FROM terms WHERE uses > 0 GROUP BY keywords, feed, listing_id
