-- uses: sale_records
WITH RECURSIVE crawls AS (
    SELECT area_id, scrape_day, list(price ORDER BY price) AS prices
    FROM (SELECT DISTINCT area_id, scrape_day, id, price FROM sale_records)
    WHERE id IS NOT NULL AND price BETWEEN 0 AND 10000000
    GROUP BY ALL
), steps AS (
    SELECT *, 0 AS step_no, 0::BIGINT AS price_floor, prices[:100] AS taken FROM crawls
    UNION ALL
    SELECT area_id, scrape_day, prices, step_no + 1, raised, list_filter(prices, lambda price: price >= raised)[:100]
    FROM (SELECT *, round_even(taken[-1], 0)::BIGINT - 1 AS raised FROM steps)
    WHERE raised > price_floor
)
SELECT area_id, scrape_day, step_no, price_floor, len(taken)::INT AS entries, taken[-1] AS top_price,
    len(list_filter(prices, lambda price: price > taken[-1])) AS remaining,
    step_no = max(step_no) OVER (PARTITION BY area_id, scrape_day) AS is_last
FROM steps
