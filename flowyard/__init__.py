"""flowyard: Spark-native batch and streaming data jobs.

Operators are plain functions from DataFrames to DataFrames built on Spark SQL,
Structured Streaming and MLlib. Domain jobs live in ``flowyard.plans`` (batch)
and ``flowyard.streaming`` (streams); reusable building blocks live in
``flowyard.operators``, ``flowyard.functions`` and ``flowyard.sources``.
"""

__all__ = ["operators", "functions", "sources", "plans", "streaming", "session"]
