"""Crawl planning and validation: price cursors for pagination and map tiles for searches with a result limit."""
