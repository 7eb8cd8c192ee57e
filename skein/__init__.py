"""skein: relational and graph analytics over follower data, written on Spark DataFrames.

Sub-packages:

* ``sources``   - typed and untyped scans of delimited text, tagged multi-input scans,
                  binary key/value files, staged intermediates, sinks and catalog tables.
* ``functions`` - column expressions: field parsing, line formatting, rank and distance arithmetic.
* ``operators`` - joins, aggregations, degree statistics, edge layouts for iterative work,
                  traversals, message passing, PageRank, shortest paths, k-means, graph generation
                  and the user-function escape hatches.
* ``plans``     - end-to-end queries and jobs that read tables from a folder and return DataFrames.
* ``streaming`` - Structured Streaming versions of the degree, mean and hourly-count queries.
"""

__version__ = "0.1.0"
