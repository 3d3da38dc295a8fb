-- The sales that may be served, on every day.
-- uses: checked_sales, sale_loads
SELECT * EXCLUDE (reasons) REPLACE (
    round(stories)::INT AS stories,
    if(abs(longitude) <= 180 AND abs(latitude) <= 90, longitude, NULL) AS longitude,
    if(abs(longitude) <= 180 AND abs(latitude) <= 90, latitude, NULL) AS latitude)
FROM checked_sales JOIN sale_loads ON scrape_dt = scrape_day
WHERE reasons = ''
