"""tillroll: retail analytics and operational decisions on Spark.

Plain functions from DataFrames to DataFrames over a three-channel retail
star schema (store, web, marketplace sales and returns, weekly stock):
saved queries, cubes, a profiling battery, derived operational tables,
business decisions, table maintenance, quality checks and streams.
"""

from tillroll.sources.world import World

__all__ = ["World"]
