-- The listing points inside a flood scenario, with the likeliest one.
-- uses: covered_probes
SELECT longitude, latitude, '1 in ' || min(return_period) || ' flood risk' AS risk
FROM (
    SELECT longitude, latitude, return_period
    FROM covered_probes
    JOIN (SELECT shape_no, return_period FROM flood_features JOIN usable_shapes USING (shape)) USING (shape_no)
    WHERE return_period IN (20, 100)
    GROUP BY ALL
    HAVING bit_or(probes) = 15
)
GROUP BY ALL
