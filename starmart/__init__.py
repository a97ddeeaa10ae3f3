"""starmart: a Spark-native game-market star schema and its reports.

Raw sales exports, catalog records and popularity measurements are landed as
bronze tables, cleaned and validated into silver, assembled into a gold star
schema (five dimensions and one fact), and analysed by reports. Every step is a
lazy DataFrame plan; Spark decides the physical strategy.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
