"""tagmesh: hashtag co-occurrence analytics on Apache Spark.

Batch and Structured Streaming jobs that extract and clean hashtags from
raw posts, count the tag pairs used together per time window, rank
trending pairs, group them into clusters, keep an expiring history of pair
counts and answer co-occurrence searches over it.
"""

__version__ = "0.1.0"
