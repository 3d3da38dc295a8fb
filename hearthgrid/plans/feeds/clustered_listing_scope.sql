-- uses: listing_scope
FROM listing_scope
