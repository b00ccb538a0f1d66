"""Market Pulse: coin-market, news and forum-sentiment analytics on Apache Spark.

The package turns fetched API responses into landed NDJSON records, loads landed
files into bronze tables (batch or Structured Streaming), types and de-duplicates
them into silver tables, builds a coin dimension and daily facts, checks every
layer, and answers the project's question: does news sentiment line up with the
next price move?

Every step is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans and distributes the work.

Subpackages:

* ``functions`` - column expressions (text cleaning, time parsing, labels).
* ``sources``   - reading tables, raw payloads and landing lines; the NDJSON sink.
* ``operators`` - reusable relational operators (dedup, mention matching,
  sentiment scoring, data-quality checks).
* ``plans``     - the pipeline's datasets, from extraction to gold.
* ``streaming`` - the exactly-once bronze loader on Structured Streaming.
* ``jobs``      - ready-to-run jobs taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
