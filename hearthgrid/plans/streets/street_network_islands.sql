-- uses: road_segments
WITH RECURSIVE pieces(node_id, component_id) USING KEY (node_id) AS (
    SELECT DISTINCT one, one FROM road_segments
    UNION ALL
    SELECT other, min(changed.component_id)
    FROM pieces AS changed JOIN road_segments ON one = changed.node_id
    JOIN recurring.pieces AS known ON known.node_id = other
    WHERE changed.component_id < known.component_id
    GROUP BY other
), sized AS (SELECT *, count(*) OVER (PARTITION BY component_id) AS component_nodes FROM pieces)
SELECT *, rank() OVER (ORDER BY component_nodes DESC, component_id) = 1 AS is_main FROM sized
