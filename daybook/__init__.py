"""daybook: a Spark-native daily sales pipeline.

The package turns raw daily sales drops into priced, US-dollar sales:

* ``functions``  column expressions: missing-value tokens, text-to-number and
  text-to-timestamp parsing, money arithmetic.
* ``operators``  DataFrame -> DataFrame building blocks: repair from the hold
  set, validation, pricing, currency conversion, dimension histories, audits.
* ``sources``    readers and writers: landing drops, the dated lake folders,
  dimension files and the warehouse table.
* ``plans``      whole jobs: one daily run, a resumable date-range backfill,
  reruns and the reports built on the published rows.
* ``streaming``  the same daily run driven by Structured Streaming.
"""

__all__ = ["schemas"]
