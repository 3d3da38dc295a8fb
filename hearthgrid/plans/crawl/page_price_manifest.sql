-- uses: sale_records
WITH pages AS (
    SELECT area_id, scrape_day, page_no, count(*) AS records, max(price) FILTER (price >= 0) AS top_price,
        round_even(top_price, 0)::BIGINT AS whole
    FROM sale_records GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (whole), printf('%08d', whole) AS file_tag,
    lag(whole - 1, 1, 0) OVER (PARTITION BY area_id, scrape_day ORDER BY page_no) AS price_floor,
    whole - 1 AS next_floor, coalesce(price_floor = next_floor, false) AS is_stalled
FROM pages
