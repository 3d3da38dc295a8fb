-- uses: checked_sales
WITH homes AS (
    SELECT mls_id, longitude AS x, latitude AS y,
        translate(nullif(postal_code, ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code,
        coalesce(abs(x) <= 180 AND abs(y) <= 90 AND (x <> 0 OR y <> 0), false) AS is_plausible
    FROM checked_sales WHERE reasons = '' AND scrape_dt = (SELECT max(scrape_day) FROM sale_listings)
), anchored AS (
    SELECT *, coalesce(
        (SELECT [median(x), median(y)] FROM homes WHERE is_plausible AND code = home.code HAVING count(*) >= 3),
        (SELECT [median(x), median(y)] FROM homes WHERE is_plausible AND code[:3] = home.code[:3] HAVING count(*) >= 3)
    ) AS anchor
    FROM homes AS home
), judged AS (
    SELECT *, list_transform([[x, y], [y, x]], lambda pin: abs(pin[1]) <= 180 AND abs(pin[2]) <= 90 AND pin <> [0, 0]
        AND sin(radians(pin[2] - anchor[2]) / 2) ** 2
            + cos(radians(pin[2])) * cos(radians(anchor[2])) * sin(radians(pin[1] - anchor[1]) / 2) ** 2
            <= sin(100000 / 6371008.7714 / 2) ** 2) AS fits,
        CASE WHEN fits[1] OR is_plausible AND anchor IS NULL THEN 'kept' WHEN fits[2] THEN 'swapped'
             WHEN anchor IS NOT NULL THEN 'imputed' ELSE 'unknown' END AS status
    FROM anchored
)
SELECT mls_id, status, CASE status WHEN 'kept' THEN x WHEN 'swapped' THEN y ELSE anchor[1] END AS longitude,
    CASE status WHEN 'kept' THEN y WHEN 'swapped' THEN x ELSE anchor[2] END AS latitude
FROM judged
