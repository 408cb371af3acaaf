"""Ready-to-run jobs over a folder of store tables.

Every job has the form ``job(spark, root)``: ``root`` is a folder holding the
store's tables as ``<name>.parquet`` (the control table ``ingest_control``,
the applied list ``ingestion_objects``, landed ``bronze_<T>`` tables with their
``_batch_id``, live ``src_<S>`` source tables, and any other table a job
names). Each job returns a lazy DataFrame. Jobs that write put their lake
under a fresh folder in the session's shared scratch folder and leave it in
place, since the returned DataFrame reads from it.
"""
