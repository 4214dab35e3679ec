"""Customer analytics and table cleaning on Apache Spark.

The package turns raw web-shop sessions, hotel reviews, delivery purchases
and property sales into the reports an analytics team keeps running:
traffic and revenue summaries, conversion funnels, product affinity, cohort
retention, repeat-guest behaviour and a cleaned property-sales table.

Layout:

* ``functions`` - column expressions (date parsing and formatting, address
  splitting, safe ratios) that stay inside Spark's generated code.
* ``sources`` - declared input schemas, table readers and safe writers.
* ``operators`` - ``DataFrame -> DataFrame`` transformations, one per
  analysis or cleaning step.
* ``plans`` - ready-made jobs of ``(spark, data_dir)`` that read the raw
  tables and run an operator, with DuckDB SQL that states the same result.
* ``streaming`` - Structured Streaming versions of the traffic jobs.
"""

__version__ = "0.1.0"
