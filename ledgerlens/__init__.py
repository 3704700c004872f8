"""ledgerlens: payment-transaction analytics on Apache Spark.

The library turns a raw payment feed (transactions, customers, products)
into cleaned tables, business reports, anomaly flags from a distributed
Isolation Forest, K-Means customer segments and dashboard exports.  Every
step is a DataFrame-to-DataFrame function, so Catalyst can push filters
and projections into the scans and plan the shuffles.

Subpackages:

* ``sources``   - declared schemas, table readers, CSV/Parquet writers,
                  view registration and the incremental keyed load.
* ``functions`` - column expressions shared by every job: exact money
                  arithmetic, status normalisation, seeded hashing.
* ``operators`` - reusable building blocks: feed preparation, features,
                  exact order statistics, skew-safe joins, Isolation
                  Forest, K-Means restarts, silhouette.
* ``plans``     - the reports, anomaly and segmentation jobs, chart and
                  export tables, and ``jobs`` with one (spark, source)
                  entry point per job.
* ``streaming`` - Structured Streaming versions of the daily revenue,
                  z-score alert and anomaly scoring jobs.
"""

__version__ = "0.1.0"
