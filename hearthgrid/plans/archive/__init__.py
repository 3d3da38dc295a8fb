"""Write and inspect the archive of zipped JSON pages, and backfill snapshots from it."""
