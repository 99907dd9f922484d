"""touchline: football match-event analytics on Spark.

The package turns match tables (games, line-ups, on-ball actions and raw
provider events) into action values, success probabilities and player,
position, team and league reports. Every function takes and returns Spark
DataFrames; nothing loops over games on the driver.

Layout:

- ``functions``  column expressions: vocabularies, pitch geometry, match clock
- ``sources``    reading, landing, storing and exporting tables
- ``operators``  DataFrame-to-DataFrame building blocks (splits, game states,
  features, labels, valuation, metrics, ordering helpers)
- ``ml``         Spark ML model builders (boosted trees, additive model, GAM)
- ``plans``      runnable jobs of the form ``job(spark, data_dir, ...)``
- ``streaming``  Structured Streaming landing of raw events
"""

__version__ = "0.1.0"
