"""Load commute bands and grocery stores, and spatially join listings to them."""
