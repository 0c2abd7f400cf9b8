"""Bike-share demand and weather analytics on Spark DataFrames.

The package is organised by role:

* ``ridedemand.sources``   - readers that turn raw trip, weather and prediction
  records into typed DataFrames, and writers for the text formats.
* ``ridedemand.functions`` - Column-level parsers and calendar helpers.
* ``ridedemand.operators`` - DataFrame-in, DataFrame-out building blocks:
  demand counts, screening, gap filling, models, metrics, linear algebra.
* ``ridedemand.plans``     - complete jobs over a data folder, one function per
  report, each taking ``(spark, data_dir)``.
* ``ridedemand.streaming`` - Structured Streaming and incremental-merge jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
