"""contrail: a Spark-native Bronze, Silver and Gold engine for air-traffic snapshots.

Landed snapshot files and aircraft-registry dumps are scanned, typed, deduplicated,
partitioned by hour, enriched with registry attributes and profiled, all as DataFrame
transformations that Catalyst plans and Spark distributes.
"""

__version__ = "0.1.0"
