WITH tiles AS (
    SELECT ne_corner, sw_corner, count(*) AS responses, max(coalesce(len(results), 0))::INT AS most_results,
        list_transform([ne_corner, sw_corner], lambda corner: if(
            regexp_full_match(corner || ',', '( *[+-]?[0-9]{1,9}(\.[0-9]+)? *,){2}'),
            string_split(replace(corner, ' ', ''), ',')::DOUBLE[], NULL)) AS corners
    FROM store_responses GROUP BY 1, 2
)
SELECT ne_corner, sw_corner, corners[1][1] AS north, corners[1][2] AS east, corners[2][1] AS south,
    corners[2][2] AS west, responses, most_results, most_results >= 50 AS is_saturated
FROM tiles
