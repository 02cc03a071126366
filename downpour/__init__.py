"""downpour: how conditions that last a while (rain) relate to events that happen during them (traffic).

The library is a set of ``DataFrame -> DataFrame`` building blocks on Spark:

* ``sources``    - typed readers for event tables, delivered CSV lines, tar.gz exports,
                   state-partitioned Parquet landings and the result-document store.
* ``operators``  - projections and filters, the binned point-in-interval join,
                   interval merging and de-duplication.
* ``functions``  - column expressions: exact decimal rounding, display text, keys, stamps.
* ``plans``      - the analyses (distributions, dry-versus-rain, rain shares, profiles),
                   the result documents and the whole batch job.
* ``streaming``  - Structured Streaming versions of ingest and of the rain analyses.
* ``jobs``       - entry points of the form ``job(spark, data_dir)`` that read the tables
                   from a folder of Parquet files and return one result DataFrame.

Nothing is collected to the driver: every analysis is a Spark plan over whole tables.
"""

__version__ = "0.1.0"
