-- uses: shape_edges
WITH RECURSIVE features AS (
    SELECT feature_id, return_period, shape_no FROM flood_features JOIN usable_shapes USING (shape)
), edges AS (
    FROM features JOIN shape_edges USING (shape_no)
), meeting AS (
    SELECT a.feature_id AS one, b.feature_id AS other
    FROM edges AS a JOIN edges AS b ON a.return_period = b.return_period AND a.y1 <= b.y2 AND b.y1 <= a.y2
    WHERE least(a.x1, a.x2) <= greatest(b.x1, b.x2) AND least(b.x1, b.x2) <= greatest(a.x1, a.x2)
      AND sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
        * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) <= 0
      AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
        * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) <= 0
), in_rings AS (
    SELECT corner.feature_id AS one, x, y, edges.feature_id AS other, part, ring_no
    FROM (SELECT DISTINCT feature_id, return_period, x1 AS x, y1 AS y FROM edges) AS corner
    JOIN edges USING (return_period)
    WHERE y1 <= y AND y < y2 AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
), contained AS (
    SELECT one, other FROM in_rings GROUP BY one, x, y, other, part HAVING max(ring_no) = 1
), links AS (
    FROM meeting UNION FROM contained UNION SELECT other, one FROM contained
), reached AS (
    SELECT feature_id, return_period, feature_id AS one FROM features
    UNION SELECT feature_id, return_period, other FROM reached JOIN links USING (one)
)
SELECT feature_id, return_period, min(one) AS zone_id, count(*) AS zone_features FROM reached GROUP BY ALL
