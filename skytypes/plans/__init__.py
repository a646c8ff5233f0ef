"""Batch jobs on the weather tables.

Each job takes a SparkSession and the ``source`` of its tables, and returns a DataFrame. The source
is a directory of Parquet tables or any :class:`skytypes.sources.tables.Source`, such as the catalog
or a database. Jobs are configured with keyword arguments. Common ones are:

``output``
    The output directory for tables and models; defaults to a new one in ``spark.checkpoint.dir``.
    Pass the directory of an interrupted run to resume it.
``details``
    Also report diagnostics that need extra computation, such as counts and first rows.
``centers``
    The name of a set in ``start_centers``, or the cluster centers themselves.

A reading is *usable* if all its features are finite. Rows are not deduplicated unless a job
documents otherwise.
"""
