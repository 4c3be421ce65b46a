"""quaystar: a Spark-native warehouse for container-terminal operations.

Loads vessel-call operation records (workbook rows or JSON events) into a
star schema of eight dimensions and one fact table, and reports on it.
Everything runs as Spark DataFrame jobs; see README.md for the layout.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
