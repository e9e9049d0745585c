"""Spark jobs. Each takes a Spark session and a location, and returns a DataFrame."""
