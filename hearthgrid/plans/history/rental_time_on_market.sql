-- uses: carried_first_seen
WITH runs AS (
    SELECT arg_min(coalesce(listing_type, 'unknown'), load_no) AS listing_type, count(*) AS run_length,
        min(loads_ago) > 0 AS has_ended
    FROM carried_first_seen GROUP BY rental_id, first_seen_dt HAVING min(load_no) > 1
), lengths AS (
    SELECT listing_type, loads, count(*) AS at_risk, count(*) FILTER (has_ended AND run_length = loads) AS ended
    FROM (SELECT *, unnest(generate_series(1, run_length))::INT AS loads FROM runs)
    GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY listing_type ORDER BY loads) AS survival FROM lengths
