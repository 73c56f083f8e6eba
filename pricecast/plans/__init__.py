"""The named jobs over the house-price tables.

Every job is a function ``job(spark, tables_dir)`` that reads the tables it
needs from ``tables_dir`` (one ``<name>.parquet`` per table) and returns a
DataFrame.  Jobs that keep artefacts (saved models, stream checkpoints,
sinks and monitor state) put them under the session's checkpoint folder.
"""
