"""tripmart: a Spark-native ELT and analytics library for monthly taxi-trip files.

Monthly trip files land in an audited raw layer (partitioned by file year and
month), pass data-quality rules, and are modelled as a star schema of one trip
fact and five dimensions.  Reports over raw and clean layers are plain
DataFrames.  Every step is a DataFrame transformation that Spark plans and runs
distributed; nothing row-level passes through the driver.
"""

__all__ = ["model", "functions", "sources", "operators", "plans", "streaming"]
