-- The rows of every search's full and newest report.
-- uses: search_sale_commuter, search_sale_compact, search_sale_premium, search_rental
WITH matches AS (
    SELECT *, greatest(mls_insert_dt, price_change_dt, first_seen_dt) AS recency
    FROM (SELECT 'commuter' AS search_name, * FROM search_sale_commuter
          UNION ALL BY NAME SELECT 'compact' AS search_name, * FROM search_sale_compact
          UNION ALL BY NAME SELECT 'premium' AS search_name, * FROM search_sale_premium
          UNION ALL BY NAME SELECT 'rental' AS search_name, * FROM search_rental)
)
SELECT 'full' AS report, * FROM matches
UNION ALL
SELECT 'new', * REPLACE (row_number() OVER (PARTITION BY search_name ORDER BY position) AS position)
FROM (FROM matches QUALIFY recency = max(recency) OVER (PARTITION BY search_name))
