"""Transform raw feed records into daily snapshots and current listing tables."""
