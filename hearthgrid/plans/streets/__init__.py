"""Street network clipping, validation, routing and isochrone generation."""
