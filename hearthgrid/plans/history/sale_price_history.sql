-- uses: accepted_sales
WITH stretches AS (
    SELECT *, load_no - row_number() OVER (PARTITION BY mls_id, price ORDER BY load_no) AS stretch
    FROM accepted_sales
), versions AS (
    SELECT mls_id, price, min(scrape_day) AS valid_from, max(load_no) + 1 AS load_no
    FROM stretches GROUP BY mls_id, price, stretch
)
SELECT mls_id, row_number() OVER in_time::INT AS version_no, valid_from, scrape_day AS valid_to, price,
    price - lag(price) OVER in_time AS price_delta
FROM versions LEFT JOIN sale_loads USING (load_no)
WINDOW in_time AS (PARTITION BY mls_id ORDER BY valid_from)
