"""fxsales: exchange-rate ingestion and sales analytics on Apache Spark.

The package turns raw rate-service responses into typed rate tables and rate
history, lands order-line CSV data into typed tables, reports on sales, and
trains, saves and applies a linear regression of order-line totals.

Layout:

* ``sources``   -- reading tables and text files, HTTP fetching, shared storage.
* ``functions`` -- column expressions and small vectorised helpers.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- runnable jobs and reports over a folder of tables.
* ``streaming`` -- Structured Streaming versions of the ingestion jobs.
"""

__version__ = "0.1.0"
