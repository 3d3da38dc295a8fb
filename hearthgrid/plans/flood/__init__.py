"""Flood map ingestion, listing flood risk, and flood zones, outlines and coverage."""
