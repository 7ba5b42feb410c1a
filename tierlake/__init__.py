"""tierlake: layered (bronze / silver / gold) data-lake building blocks on Spark.

Raw JSON records land append-only in date-partitioned bronze folders, are
deduplicated, normalised and validated into partitioned Parquet (silver),
aggregated into summary tables (gold) and published through the Spark
catalog.  Every step is a ``DataFrame -> DataFrame`` function that takes its
column names as arguments, so the same operators serve any record type; the
brewery directory is the bundled preset (:mod:`tierlake.plans.spec`).

The caller owns the ``SparkSession``: nothing here creates or stops one, and
no operator collects table rows to the driver.
"""

__version__ = "0.1.0"
