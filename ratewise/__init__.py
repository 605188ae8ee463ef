"""Review-platform analytics on Spark.

Operators take and return DataFrames. ``ratewise.plans`` holds ready-made jobs that read the raw
tables from a folder and return one named result each; ``ratewise.operators`` holds the reusable
building blocks those jobs are made of.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
