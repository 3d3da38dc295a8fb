-- uses: accepted_rentals
WITH strongholds AS (
    SELECT user_id, lower(trim(neighbourhood, ' ')) AS main_neighbourhood
    FROM accepted_rentals WHERE main_neighbourhood <> ''
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(DISTINCT rental_id) DESC, main_neighbourhood) = 1
)
SELECT user_id, count(DISTINCT rental_id) AS units, count(*) AS unit_days,
    count(*) FILTER (loads_ago = 0) AS current_units,
    current_units / (SELECT nullif(count(*), 0) FROM accepted_rentals WHERE loads_ago = 0) AS current_share,
    median(price) FILTER (loads_ago = 0) AS median_rent, main_neighbourhood
FROM accepted_rentals LEFT JOIN strongholds USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id, main_neighbourhood
