-- uses: sale_current_load
WITH peaks AS (
    SELECT mls_id, price AS peak_price, scrape_day AS peak_day FROM accepted_sales
    QUALIFY row_number() OVER (PARTITION BY mls_id ORDER BY price DESC NULLS LAST, scrape_day DESC) = 1
), cuts AS (
    SELECT *, translate(postal_code[:3], 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS district,
        peak_price - price AS cut
    FROM sale_current_load JOIN peaks USING (mls_id)
    WHERE postal_code IS NOT NULL AND price >= 10000 AND cut > 0
)
SELECT district, row_number() OVER (PARTITION BY district ORDER BY cut DESC, mls_id)::INT AS position, mls_id,
    price, peak_price, peak_day, cut, cut / peak_price AS cut_share
FROM cuts
QUALIFY position <= 10
