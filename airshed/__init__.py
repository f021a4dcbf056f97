"""airshed: air-quality sensor analytics on Spark.

Turns landed station readings, a station registry, hourly weather and raw feed
payloads into clean hourly series, quality reports, gap and interpolation
tables, weather-joined master tables, profiles, correlations, spatial station
features and forecast-ready datasets.  Every operator is a function from
DataFrames to DataFrames built from Spark's own expressions, aggregates,
windows and joins, so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
