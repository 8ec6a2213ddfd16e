"""reviewlake: app-store review analytics on Apache Spark.

The package ingests paginated review feeds into keyed tables, scores
sentiment and topics with pluggable distributed scorers, and joins the
results across markets into one wide table (the "one big table", OBT).

Layout:

* ``functions``  column expressions (dates, text, JSON fields, PII patterns)
* ``sources``    readers and the versioned table store
* ``operators``  pure DataFrame -> DataFrame building blocks
* ``plans``      end-to-end batch jobs built from the operators
* ``streaming``  Structured Streaming versions of the ingest and scoring jobs
* ``jobs``       one ``(spark, tables_dir)`` entry point per named query
"""

__version__ = "0.1.0"
