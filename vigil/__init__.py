"""vigil: security-log analytics on Spark.

Raw topic records land in Bronze, are parsed into typed Silver tables and
counted by sliding-window detectors into Gold; reports, table upkeep and data
quality checks run over the same tables. The same DataFrame transforms serve
batch jobs and Structured Streaming.
"""

__version__ = "0.1.0"
