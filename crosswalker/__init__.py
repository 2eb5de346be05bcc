"""crosswalker: record linkage between conference-call speakers and forecast analysts on Spark.

The two sources share no person or broker identifier. The library reduces each side to an
analyst-broker-firm-year panel, standardizes surnames with native Spark expressions, matches the
panels on surname, accounting firm key and year, and lets every match vote for the most likely
identifier pair. Every step is a DataFrame function; ``crosswalker.jobs`` wires them to tables.
"""

__all__ = ["jobs"]
