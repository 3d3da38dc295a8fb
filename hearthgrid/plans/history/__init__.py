"""Listing history: additions, changes and removals across loads."""
