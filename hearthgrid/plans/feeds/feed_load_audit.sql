-- uses: checked_sales, checked_rentals
WITH arrived AS (
    SELECT feed, scrape_day, count(*) AS raw_rows, count(*) FILTER (outcome = 'filtered') AS filtered_rows,
        count(*) FILTER (outcome = 'rejected') AS rejected_rows, count(*) FILTER (outcome = 'clean') AS clean
    FROM (SELECT 'sale' AS feed, scrape_day, outcome FROM sale_records
          UNION ALL SELECT 'rental', scrape_day, outcome FROM rental_records)
    GROUP BY ALL
), checked AS (
    SELECT 'sale' AS feed, scrape_dt::DATE AS scrape_day, reasons, longitude, latitude FROM checked_sales
    UNION ALL SELECT 'rental', scrape_dt::DATE, reasons, longitude, latitude FROM checked_rentals
)
SELECT feed, scrape_day, raw_rows, filtered_rows, rejected_rows, min(clean) - count(reasons) AS repeated_rows,
    count(*) FILTER (reasons <> '') AS refused_rows, count(*) FILTER (reasons = '') AS loaded_rows,
    count(*) FILTER (reasons = '' AND (abs(longitude) <= 180 AND abs(latitude) <= 90) IS NOT TRUE)
        AS loaded_without_point
FROM arrived LEFT JOIN checked USING (feed, scrape_day)
GROUP BY ALL
