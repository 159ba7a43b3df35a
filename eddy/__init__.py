"""eddy: event-stream analytics as Spark DataFrame operators.

Operators are plain functions from DataFrames to DataFrames.  They run on
batch tables and, where Spark allows, on Structured Streaming DataFrames.
Planning, execution, shuffles and state storage are left to Spark.

Sub-packages:

* ``sources``   - table loaders, landing-file and message-line parsers
* ``functions`` - reusable column helpers and scalable building blocks
  (bucketed prefix scans, as-of lookups, ordered keyed scans)
* ``operators`` - the analytic operators (windows, joins, patterns, ...)
* ``plans``     - end-to-end jobs over the event tables, plus SQL forms
* ``streaming`` - Structured Streaming forms of the jobs
* ``sinks``     - keyed upsert, key-value, search-index and message sinks
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
