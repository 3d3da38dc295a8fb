-- uses: accepted_sales
WITH today AS (SELECT mls_id, load_no, price AS new_price, to_json(sale) AS new_row FROM accepted_sales AS sale),
earlier AS (SELECT mls_id, load_no + 1 AS load_no, new_price AS old_price, new_row AS old_row FROM today),
compared AS (
    SELECT *, list_filter(json_keys(new_row), lambda name: json_extract(old_row, name) <> json_extract(new_row, name)
                          AND name NOT IN ('scrape_dt', 'scrape_day', 'load_no', 'loads_ago')) AS differing
    FROM today FULL JOIN earlier USING (mls_id, load_no)
)
SELECT mls_id, scrape_day,
    CASE WHEN old_row IS NULL THEN 'added' WHEN new_row IS NULL THEN 'removed' ELSE 'changed' END AS change,
    coalesce(array_to_string(list_sort(differing), ','), '') AS changed_columns, old_price, new_price
FROM compared JOIN sale_loads USING (load_no)
WHERE change <> 'changed' OR changed_columns <> ''
