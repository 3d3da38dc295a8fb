-- uses: enriched_sales
SELECT mls_id,
    CASE WHEN old_point IS NULL THEN 'insert' WHEN point IS NULL THEN 'delete'
         WHEN point IS DISTINCT FROM old_point THEN 'move' ELSE 'reuse' END AS action,
    price, work_car_time, downtown_walk_transit_time, grocery_store_name, m_to_grocery, flood_risk
FROM (FROM enriched_sales WHERE loads_ago = 0)
FULL JOIN (SELECT mls_id, point AS old_point FROM enriched_sales WHERE loads_ago = 1) USING (mls_id)
