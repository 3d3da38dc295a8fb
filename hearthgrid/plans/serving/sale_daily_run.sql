-- uses: report_rows
SELECT search_name, report, mls_id, position, link, price, mls_insert_dt, price_change_dt, flood_risk,
    grocery_store_name, m_to_grocery
FROM report_rows
WHERE search_name <> 'rental'
