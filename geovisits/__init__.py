"""geovisits: place matching, visit detection and place recommendation on Spark.

Operators (``geovisits.operators``) are functions from DataFrames to
DataFrames built from Spark's own expressions, joins, aggregates and
windows. Jobs (``geovisits.plans``) read the stored tables, compose the
operators and store results. ``geovisits.streaming`` keeps results current
as new files land.
"""
