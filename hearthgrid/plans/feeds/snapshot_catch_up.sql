-- uses: clean_sales
WITH stop AS (SELECT max(scrape_day) - INTERVAL 5 DAY AS stop_time FROM sale_listings),
days AS (SELECT scrape_day, bool_and(landed_at >= stop_time) AS was_pending FROM sale_listings, stop GROUP BY 1),
distinct_rows AS (SELECT * EXCLUDE (landed_at), min(landed_at) AS first_landed FROM clean_sales GROUP BY ALL),
counts AS (
    SELECT scrape_dt::DATE AS scrape_day, count(*) AS total, count(*) FILTER (first_landed < stop_time) AS early
    FROM distinct_rows, stop GROUP BY 1
)
SELECT scrape_day, was_pending, if(was_pending, NULL, coalesce(early, 0)) AS rows_first,
    coalesce(if(was_pending, total, early), 0) AS rows_second, coalesce(total, 0) AS rows_forced
FROM days LEFT JOIN counts USING (scrape_day)
