"""Retail sales and purchase analytics on Apache Spark.

The package cleans raw store sales files, loads them into a sales table,
reports daily revenue, cost and profit per location and per store, ingests a
purchase topic into a keyed purchase table with Structured Streaming, and
computes month-over-month retention, cohort retention and the monthly
repurchase rate.  Every transform takes and returns DataFrames built from
Spark's own functions, so Catalyst plans and distributes all of the work.

Sub-packages:

* ``functions`` - column expressions (text cleaning, money, calendar, rates)
* ``operators`` - DataFrame transforms (cleaning, profit, retention, messages)
* ``sources``   - readers and writers (tables, CSV files, topic folders, JDBC)
* ``streaming`` - Structured Streaming jobs (ingest, running metrics)
* ``plans``     - end-to-end jobs that read the stored tables of a folder
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
