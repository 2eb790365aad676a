"""frostline: cold-chain telemetry on Spark.

RFID tags on chilled goods report temperatures while a truck follows a route.
This package turns the raw broker messages into typed readings, judges each
reading against its product's allowed range from the supplier, routes the
results to a history table and to message topics, and runs the audits and
roll-ups a data team needs on top (excursions, delivery quality, supplier
limits, route progress).

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code runs in batch jobs and inside Structured
Streaming micro-batches.  ``frostline.jobs`` wires the operators to the stored
tables as ready-to-run jobs of ``(spark, data_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
