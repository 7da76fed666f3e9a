"""quarry: batch and streaming analyses of places, news items, housing surveys
and film rentals, written as Spark DataFrame jobs.

Sub-packages:

* ``sources``   -- declared schemas, table/CSV/JSON/text readers and sinks.
* ``functions`` -- column expressions (cleaning, parsing, recoding).
* ``operators`` -- reusable relational building blocks (latest version per key,
  top-k, ties, graph traversal, sketches, upserts).
* ``plans``     -- the analyses themselves, one module per dataset.
* ``streaming`` -- Structured Streaming versions of the incremental analyses.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
