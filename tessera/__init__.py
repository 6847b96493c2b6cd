"""tessera: document, graph, recommendation and event-stream jobs on Spark.

Every public function takes and returns Spark DataFrames (or Columns), so the
jobs compose with ordinary DataFrame code and Spark SQL.  Sub-packages:

* ``sources``   - readers that turn raw inputs (text lines, edge lists, XML
  fragments, binary document dumps, streams) into typed DataFrames.
* ``sinks``     - writers: collection store, keyed and indexed writes,
  binary dump export.
* ``functions`` - Column-level helpers (tokenising, object ids, JSON, paths).
* ``operators`` - relational building blocks: aggregations, graph rank,
  recommenders, bulk updates, ordering, map/reduce with user functions.
* ``streaming`` - Structured Streaming sinks for log events.
* ``plans``     - the complete jobs, each a function of (spark, data_dir).
"""

__version__ = "0.1.0"
