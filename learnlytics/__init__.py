"""learnlytics: the data warehouse and real-time metrics of an online-learning business, on Spark.

Layers:
- ``sources``: raw JSON-line logs, the topic feed, and partitioned table readers and writers.
- ``functions``: column expressions shared by every job (JSON reading rules, masking, rounding, IPv4).
- ``operators``: DataFrame-to-DataFrame transformations (cleansing, summaries, reports, stream logic).
- ``streaming``: Structured Streaming jobs and their serving-table sinks.
- ``plans``: runnable jobs that read a folder of raw inputs and compose the operators.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
