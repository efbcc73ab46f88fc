"""flightlake: a Spark-native flight-event lakehouse.

Raw flight deliveries from an event log (or on-time CSV files) are captured
untyped in Bronze, validated and quarantined, typed and upserted into a keyed
Silver table, rebuilt into a Gold star schema, and analysed with DataFrame
queries.  Health, drift and workflow checks run as Spark jobs over the same
tables.
"""

__version__ = "0.1.0"
