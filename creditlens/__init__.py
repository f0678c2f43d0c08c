"""creditlens: customer-transaction credit-risk analytics on Spark.

The package turns a payments ledger into per-customer features, a proxy
high-risk label from recency / frequency / monetary clustering, tuned and
compared classifiers, and batch or streaming risk scores.  Every step is a
DataFrame / MLlib / Structured Streaming job.

Layout:
  functions/  column expressions (time parsing, null handling, JSON fields)
  sources/    table readers, partner CSV parsing, CSV sink
  operators/  DataFrame -> DataFrame building blocks and fitted estimators
  plans/      end-to-end jobs over a folder of tables, one per report
  streaming/  the streaming scorer
"""

__version__ = "0.1.0"
