"""changeflow: a control-table-driven change-data pipeline on Apache Spark.

Operational tables are polled by a watermark column into append-only bronze
tables, folded into current-state (SCD type 1) or full-history (SCD type 2)
silver tables, and summarised into gold tables. Every step is a Spark
DataFrame plan; only control rows, watermarks and counts reach the driver.

Layout:

- ``functions``: column helpers (tie-break ordering, date bounds, typed literals).
- ``operators``: DataFrame -> DataFrame operators (SCD folds, incremental apply,
  gold aggregates, point-in-time lookups, audits).
- ``sources``: the control table, the lake layout (bronze batches, versioned
  snapshots), polling and landing, JDBC reads.
- ``streaming``: raw bronze streams and checkpointed silver folds.
- ``plans``: reconcile, transform and the daily refresh.
- ``jobs``: ready-to-run jobs of the form ``job(spark, root)`` over a folder of
  store tables.
"""

__version__ = "0.1.0"
