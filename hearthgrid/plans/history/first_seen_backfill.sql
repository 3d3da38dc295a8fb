-- uses: carried_first_seen
SELECT rental_id, scrape_day, first_seen_dt,
    dense_rank() OVER (PARTITION BY rental_id ORDER BY first_seen_dt)::INT AS run_no,
    row_number() OVER (PARTITION BY rental_id, first_seen_dt ORDER BY scrape_day)::INT AS loads_in_run
FROM carried_first_seen
