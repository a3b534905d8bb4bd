"""salescope: sales analytics on Spark, in batch and as a stream.

The same DataFrame transforms compute ranked totals (units and revenue per
SKU, revenue per category, rows per shipping state) over a sales export read
as a table and over a message topic read with Structured Streaming. Results
are kept in versioned result tables through keyed upserts, and a report
reconciles the streaming results with the batch results.

Layout:

* ``functions`` - column expressions: lenient casts, exact money sums, JSON
  encoding and parsing, report labels.
* ``sources`` - sales CSV exports, message topics, stored result tables.
* ``operators`` - column checks, totals, top-k, approximate summaries,
  reconciliation, run-log analytics, keyed merge.
* ``sinks`` - the versioned result store and the message publisher.
* ``streaming`` - the checkpointed streaming totals job.
* ``plans`` - the batch job, the report, the benchmark and the full run.
* ``runs`` - each job as a function of ``(spark, data_dir)`` over a folder of
  Parquet tables.
"""

__version__ = "0.1.0"
