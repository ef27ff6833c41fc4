"""The lab's batch jobs and reports.

Each job is a function that takes DataFrames or paths. A companion query takes ``(spark, tables)``, runs the
job on the lab's table directory and returns the result. Queries that write data also take an ``output``
directory, which defaults to a new directory in the shared workspace.
"""
