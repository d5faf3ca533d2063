"""Spark-native analytics for a game store's catalogue and user reviews.

The package turns raw landing data (store-item batches, the tag catalogue, per-app
review files and the app list) into typed, deduplicated tables and answers the
catalogue, similarity, distribution and audit questions on top of them, all as
DataFrame and Spark SQL plans.

Layout:

* ``sources``    reading landing data, writing and publishing tables
* ``functions``  column expressions and SQL functions (tag filter, revenue, epochs)
* ``operators``  ``DataFrame -> DataFrame`` transforms
* ``plans``      end-to-end jobs taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the loads and counters
"""

__version__ = "0.1.0"
