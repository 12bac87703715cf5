"""cleanfit: DataFrame operators and jobs that take raw listing and customer tables
to cleaned training sets, fitted models and cross-validated metrics on Spark.

Layout:
    functions/  column-level helpers (NaN handling, type groups, range buckets)
    sources/    table storage, schemas, CSV snapshots and JSON reports
    operators/  table-to-table operators: cleaning, profiling, quantiles,
                ordering, splits, features, models and metrics
    plans/      end-to-end jobs over the listing, churn and prediction tables
    streaming/  Structured Streaming jobs over the listing change feed
"""

__version__ = "0.1.0"
