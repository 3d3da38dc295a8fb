"""Spark MLlib models that impute missing listing fields and evaluate asking prices."""
