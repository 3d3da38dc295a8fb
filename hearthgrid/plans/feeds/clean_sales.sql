-- The snapshot columns of each wanted, readable sale record, copies included.
-- uses: sale_records
SELECT id AS mls_id, mlsnumber AS mls_number, stories, publicremarks AS listing_description,
    bedrooms_above, bedrooms_below, bedrooms, bathrooms, sq_feet_in, building.type AS listing_type,
    building.ammenities AS amenities, price, property.type AS property_type,
    property.address.addresstext AS listing_address, longitude, latitude,
    property.ownershiptype AS ownership_type, property.parkingtype AS parking, parking_spaces,
    land.sizetotal AS lot_size, postalcode AS postal_code, 'https://sale.example' || relativedetailsurl AS link,
    price_change_dt, mls_insert_dt, scrape_day::TIMESTAMP AS scrape_dt, landed_at
FROM sale_records
WHERE outcome = 'clean'
