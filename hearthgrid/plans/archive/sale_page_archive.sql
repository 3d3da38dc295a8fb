-- uses: page_price_manifest
SELECT format('area_{}/sale/{}/sale_{}_maxprice_{}.zip', area_id, scrape_day, scrape_day,
              coalesce(file_tag, '00000000')) AS file_path,
    count(DISTINCT page_no) AS pages, count(*) AS records, count(DISTINCT id) AS distinct_ids
FROM sale_listings JOIN page_price_manifest USING (area_id, scrape_day, page_no)
GROUP BY 1
