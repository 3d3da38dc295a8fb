-- uses: enriched_sales
WITH today AS (SELECT mls_id, load_no, price, len(failed_tests) = 0 AS is_in FROM enriched_sales),
earlier AS (SELECT mls_id, load_no + 1 AS load_no, is_in AS was_in FROM today)
SELECT mls_id, scrape_day, if(is_in, 'entered', 'left') AS change,
    CASE WHEN was_in IS NULL THEN 'listed' WHEN is_in IS NULL THEN 'delisted' ELSE 'changed' END AS cause, price
FROM (FROM today FULL JOIN earlier USING (mls_id, load_no)) JOIN sale_loads USING (load_no)
WHERE coalesce(is_in, false) <> coalesce(was_in, false)
