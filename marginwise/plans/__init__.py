"""Built-in queries that take a SparkSession and a raw Parquet directory or a database.

Queries compose sources, operators and jobs with default parameters, and return monetary columns as
doubles for charts and spreadsheets. Summary queries read the published summary from the input
directory if it exists, and otherwise compute only the parts they need. The input is read-only; any
writes go to a new database in the session's shared directory. Equivalent SQL for cross-checking is
in ``sql``.
"""
