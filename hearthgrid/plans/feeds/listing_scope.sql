-- uses: sale_records
SELECT id, scrape_day, area_id, page_no, price, longitude, latitude
FROM sale_records
WHERE property.type = 'Single Family' AND price BETWEEN 0 AND 10000000
  AND longitude BETWEEN -114.3157587 AND -113.8600018 AND latitude BETWEEN 50.842526 AND 51.2125013
