"""loglens: web access-log analytics on Spark DataFrames.

The package turns raw web-server log lines into a clean, day-partitioned access
table, classifies each request by content type and id, attaches a region through
an IP range join, and computes daily hit reports, per-city top-N rankings and
operational checks.  Every step is a plain DataFrame transformation built from
Spark's own functions, so Catalyst sees whole plans and the same code runs on a
laptop or on a cluster.

Sub-packages:

* ``functions`` - column expressions (tokenizing, time normalization, URL
  classification, IPv4 parsing).
* ``sources``   - readers for text logs, the clean table and delimited text.
* ``operators`` - DataFrame -> DataFrame steps: cleaning, enrichment, reports,
  quality checks, sessionization and approximate statistics.
* ``sinks``     - text, Parquet, catalog-table and JDBC writers.
* ``plans``     - end-to-end jobs composed from the above.
* ``streaming`` - Structured Streaming versions of the pipeline and reports.
"""

__all__ = ["settings", "schemas"]
