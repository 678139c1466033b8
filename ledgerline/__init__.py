"""Batch and streaming text analytics on Spark DataFrames.

Sub-packages:

* ``functions`` -- column expressions for parsing and rendering text lines.
* ``sources``   -- table and text-file readers, line parsers and sinks.
* ``operators`` -- joins, aggregates, orderings, graph and sketch operators.
* ``plans``     -- the jobs and queries, each taking a Spark session and a
  folder of tables.
* ``streaming`` -- the same work over tables read as streams, and
  incremental merges into stored tables.
"""

__version__ = "0.1.0"
