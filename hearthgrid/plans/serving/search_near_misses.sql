-- uses: enriched_sales
SELECT mls_id, failed_tests[1] AS failed_test, price, link,
    count(*) OVER (PARTITION BY failed_tests) AS gain_if_dropped
FROM enriched_sales
WHERE loads_ago = 0 AND len(failed_tests) = 1
