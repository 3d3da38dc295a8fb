"""Serving layer: wide tables, searches, named views, reports and the daily jobs that produce them."""
