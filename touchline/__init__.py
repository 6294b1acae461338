"""Conversion-path analytics on Spark: channels, cohorts, journeys, paths and their reports."""
