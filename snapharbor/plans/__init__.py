"""Batch jobs and reports, one package per subject area.

In each package, ``queries`` holds the entry points that take ``(spark, data_dir)``. The other modules implement the
logic on DataFrames or a ``Warehouse``. Each ``.sql`` file holds the reference SQL for the query of the same name.
"""
