"""gasledger: revision-aware gas-market time-series ETL and balance analytics on Spark.

The library turns landed publisher files (per-item observation CSV lines and
half-hourly generation JSON documents) into a typed, append-only revision log,
keeps keyed current-state tables, picks the latest revision of every figure and
rolls items up into a daily supply/demand balance with drill-downs and report
tables. Every step is a DataFrame transformation, so Catalyst plans it and the
work is spread across the cluster.

Layout:
  functions/  column expressions (units, gas days, day-first parsing, labels)
  sources/    typed readers for landed and configuration tables, table store
  operators/  table-to-table operators (revisions, writes, balance, reports, ...)
  plans/      named queries: (spark, folder) -> DataFrame compositions
  streaming/  Structured Streaming jobs over landing folders
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
