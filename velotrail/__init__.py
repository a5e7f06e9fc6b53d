"""velotrail: bike-share trip analytics on Spark, in batch and as streams.

The library turns trip CSV rows into keyed JSON events, decodes and validates
the events of an input topic, and computes four results per event-time day
(average duration, trip count, top start station, three busiest stations).
Streams drop late trips and emit each day once, when it is final.  A small
catalog module creates, loads and reads the customers table.
"""

__version__ = "0.1.0"
