"""paddock: a Spark-native results analytics engine for motor-racing feeds.

It loads dated batches of raw CSV and JSON feeds into typed, partitioned
tables, keeps them current with keyed upserts and a queryable row history,
and derives race results, season standings and all-time rankings of drivers
and teams, using only the DataFrame and Spark SQL APIs.
"""

__version__ = "0.1.0"
