"""Sources and sinks: input tables, warehouse tables, zip archives, GeoJSON, CSV and HTML."""
