"""ledgerlens: relational feature engineering and risk scoring on Spark.

The library cleans an applicant table, derives ratio, category and peer-group
features, rolls one-to-many credit histories up to one row per applicant, and
trains, cross-validates and evaluates boosted-tree models.  Every
step is a Spark DataFrame transformation; only bounded summaries (per-column
statistics, category vocabularies, fitted models) ever reach the driver.

Layout:

* ``sources``    declared schemas, table readers, CSV/Parquet sinks, ingest jobs
* ``functions``  Column-level helpers that pin down missing-value semantics
* ``operators``  reusable DataFrame operators (clean, encode, aggregate, rank,
                 profile, metrics, model, neighbours, projection)
* ``plans``      loan-default recipes composed from the operators, and the
                 ready-to-run jobs that read a folder of tables
* ``streaming``  Structured Streaming versions of the rollups and of scoring
"""

__version__ = "0.1.0"
