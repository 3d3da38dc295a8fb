-- First-seen dates carried from each load to the next, one load at a time.
-- uses: accepted_rentals
WITH RECURSIVE carried AS (
    SELECT rental_id, load_no, scrape_dt AS first_seen_dt
    FROM accepted_rentals AS today
    WHERE NOT EXISTS (
        FROM accepted_rentals AS earlier
        WHERE earlier.rental_id = today.rental_id AND earlier.load_no = today.load_no - 1)
    UNION ALL
    SELECT today.rental_id, today.load_no, carried.first_seen_dt
    FROM carried
    JOIN accepted_rentals AS today ON today.rental_id = carried.rental_id AND today.load_no = carried.load_no + 1
)
SELECT * FROM accepted_rentals JOIN carried USING (rental_id, load_no)
