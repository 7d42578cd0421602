"""carepath: a Spark-native hospital readmission-risk workload.

Raw patient, encounter and lab tables are loaded under key and value rules,
staged, joined into a per-encounter risk mart, checked, split, used to fit a
class-weighted logistic model, scored in batch or as a stream, and published
as cohort, model-performance and feature-importance reports. Every step is a
DataFrame plan, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
