"""Curation and analysis of lab study data on Apache Spark.

``functions`` provides column expressions, ``sources`` handles I/O, ``operators`` provides generic DataFrame
transformations, and ``plans`` and ``streaming`` compose them into pipelines for a cancer-detection lab.
"""

__version__ = "0.1.0"
