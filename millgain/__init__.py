"""Throughput gain after implemented recommendations, computed with Spark.

The package measures how much throughput each grinding unit gains or loses in
the hour after operators act on a recommender's advice, compared with the hour
before the advice was issued, and publishes one report row per 4-hour shift.

Sub-packages:

- ``sources``: reading the plant tables and writing the stored report.
- ``functions``: column expressions (zone-free time arithmetic, gates).
- ``operators``: DataFrame-to-DataFrame steps (readings, schedule, windows, report).
- ``plans``: end-to-end jobs and diagnostics built from the operators.
- ``streaming``: Structured Streaming ingest and a continuously updated report.
"""

from millgain.config import DEFAULT_SETTINGS, PlantSettings

__all__ = ["DEFAULT_SETTINGS", "PlantSettings"]
