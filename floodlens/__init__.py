"""floodlens: rainfall and flood-risk analytics on Spark.

The package turns landed rainfall histories, live weather and river feeds,
terrain rasters and zone geometry into site-by-day tables, flood labels,
audits, models and alerts. Every job is a function from DataFrames (or a
folder of Parquet tables) to a DataFrame, so Catalyst plans the whole chain.

Subpackages:
  functions  Column expressions: rules, hashing, projections.
  sources    Readers for tables, landed API payloads and raster tiles; sinks.
  operators  Reusable DataFrame operators: cleaning, windows, nearest search,
             geometry, rasters, profiling, metrics and models.
  plans      The named jobs, each taking (spark, data_dir).
  streaming  Structured Streaming versions of the live jobs.
"""

__version__ = "0.1.0"
