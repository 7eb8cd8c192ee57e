"""End-to-end queries and jobs.

Every query function takes ``(spark, tables_dir)``, reads the Parquet tables it needs from that
folder and returns a DataFrame.  Where a query's result can be stated in SQL, the SQL sits beside
it as a module constant and is checked against the query by the test suite.
"""
