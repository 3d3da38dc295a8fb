SELECT format('area_{}/rental/{}/rental_{}_page_{}.zip', area_id, scrape_day, scrape_day, page_no) AS file_path,
    records, distinct_ids
FROM (
    SELECT area_id, scrape_day, page_no, count(*) AS records, count(DISTINCT id) AS distinct_ids
    FROM rental_listings GROUP BY ALL
    UNION ALL
    SELECT area_id, scrape_day, max(page_no) + 1, 0, 0 FROM rental_listings GROUP BY 1, 2
)
