"""voltaic: battery-swap network analytics on Apache Spark.

Every operator is a function from DataFrames to a DataFrame that runs
distributed through the public PySpark API.  Sub-packages:

* ``sources``    reading raw tables in input order, CSV uploads, writers that
                 publish whole versions at once, keyed inserts.
* ``functions``  column expressions shared by the operators (rounding,
                 clipping, calendar parts, great-circle distance, as-of time).
* ``operators``  cleaning, features, SQL-style analytics, marts, summaries,
                 battery health, demand forecasting, anomaly detection,
                 transfer planning and what-if planning.
* ``plans``      jobs that chain operators and write results (ETL, mart
                 refresh, forecast, anomaly and rebalancing runs) and the
                 catalogue of ready-to-run queries over a data folder.
* ``streaming``  Structured Streaming ingest of swap events.
"""

__version__ = "0.1.0"
