"""Tillhouse: an e-commerce event warehouse on Apache Spark.

Ingests gzipped JSON event files and builds a typed event table, a star schema, wide reporting tables,
order history, data test results and reports. ``python -m tillhouse --help`` lists the jobs.
"""

__version__ = "0.1.0"
