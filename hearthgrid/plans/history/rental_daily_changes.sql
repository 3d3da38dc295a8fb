-- uses: accepted_rentals
WITH today AS (SELECT rental_id, load_no, price AS new_price, to_json(unit) AS new_row FROM accepted_rentals AS unit),
earlier AS (SELECT rental_id, load_no + 1 AS load_no, new_price AS old_price, new_row AS old_row FROM today),
compared AS (
    SELECT *, list_filter(json_keys(new_row), lambda name: json_extract(old_row, name) <> json_extract(new_row, name)
                          AND name NOT IN ('scrape_dt', 'scrape_day', 'load_no', 'loads_ago')
                          AND NOT (name = 'avdate' AND (old_row -> 'avdate') = (old_row -> 'scrape_dt')
                                                   AND (new_row -> 'avdate') = (new_row -> 'scrape_dt'))) AS differing
    FROM today FULL JOIN earlier USING (rental_id, load_no)
)
SELECT rental_id, scrape_day,
    CASE WHEN old_row IS NULL THEN 'added' WHEN new_row IS NULL THEN 'removed' ELSE 'changed' END AS change,
    coalesce(array_to_string(list_sort(differing), ','), '') AS changed_columns, old_price, new_price
FROM compared JOIN rental_loads USING (load_no)
WHERE change <> 'changed' OR changed_columns <> ''
