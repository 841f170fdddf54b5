"""Batch jobs, from ingestion to reporting.

A job takes ``(spark, source)``, where ``source`` is a directory of Parquet tables or a
``marketlake.sources.Source``. A job that writes tables also takes ``target``, the data lake root.
If a job can be expressed in plain SQL, the equivalent query is stored next to it as ``<job>.sql``.
"""
