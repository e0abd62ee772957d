"""wardmart: turn raw hospital-admission extracts into a checked, queryable star schema on Spark.

Sub-packages:

* ``sources``   - readers and writers: the raw extract, the warehouse folder, CSV and JDBC export.
* ``functions`` - column expressions (title case, Unicode white space, cent rounding, date keys).
* ``operators`` - DataFrame operators: profiling, cleaning, enrichment, checks, dimensional load,
  analytics and approximate summaries.
* ``plans``     - whole jobs built from the operators (profile, clean, load, run-all) and the
  per-query entry points that read a folder of input tables.
* ``streaming`` - Structured Streaming ingest of arriving extract lines.
"""

__version__ = "0.1.0"
