"""End-to-end jobs, one module per domain.

Each job takes its input and output locations as arguments. The functions
taking ``(spark, tables)`` run a job over a folder holding one
``<name>.parquet`` per table, write any output under the session's shared
scratch folder, and return the result as a DataFrame.
"""
