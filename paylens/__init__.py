"""paylens: clean and report salary-survey data with Spark.

The package turns raw survey answers (free-text titles, amounts written as
text, dirty level and work-setting spellings) into a clean euro salary table
and the pay reports built on it.  Every step is a plain Spark DataFrame or
Column function, so the same code runs on a laptop and on a cluster.

Layout:

* ``functions`` - Column -> Column helpers (text cleaning, number parsing,
  money rounding, label maps, rate-reply parsing).
* ``sources`` - readers and writers: survey tables, CSV files, raw CSV
  landing lines, the stored salary table.
* ``operators`` - DataFrame -> DataFrame steps: cleaning, exact and
  approximate percentile fences, profiling, validation, lookups and as-of
  rate conversion, reports, de-duplication, job-family inference.
* ``plans`` - whole jobs that read a folder of tables and return a result.
* ``streaming`` - Structured Streaming versions of the ingest and reports.
"""

__version__ = "0.1.0"
