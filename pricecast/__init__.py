"""pricecast: regression analytics for house-price tables and message streams on Spark.

The library prepares and validates feature tables, trains and evaluates
random-forest price models with Spark ML, scores tables and JSON message
streams with the same saved model, and monitors the results with
latest-record feeds and rolling price and error statistics.

Layout:

* ``sources``    - tables, CSV files and message topics (Kafka or a folder mirror).
* ``functions``  - column expressions: JSON codec, strict number parsing,
                   report formatting and seeded split buckets.
* ``operators``  - DataFrame-to-DataFrame building blocks: preparation,
                   splits, models, metrics, ordering and recency.
* ``plans``      - the named jobs, each a function of ``(spark, tables_dir)``.
* ``streaming``  - Structured Streaming scoring jobs and stateful monitors.
"""

__version__ = "0.1.0"
