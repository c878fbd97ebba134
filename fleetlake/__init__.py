"""fleetlake: vehicle-telemetry ETL and cadence analytics on Spark.

The package turns paged JSON feeds of vehicles and sensor readings into
curated, partitioned Parquet tables and answers questions about them, chiefly
"what is the average time between measurements, per vehicle type?".

Layout:

* ``functions``  column expressions (time arithmetic, JSON encode/decode, keys)
* ``sources``    schemas, raw and curated readers, table writers, landing folders
* ``operators``  pure DataFrame -> DataFrame transforms (curation, cadence, fleet,
                 values, data quality, page bookkeeping, models)
* ``plans``      end-to-end jobs that read tables from a folder and run operators
* ``streaming``  Structured Streaming versions of the loads and live reports
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
