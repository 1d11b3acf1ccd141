"""Solar generation warehouse on Spark.

Cleans hourly generation pages, weather-station reports and sun-time replies,
aligns them in time, rolls them up into daily and monthly summaries, and
answers overview, drill-down, daylight, comparison and regression reports,
all as DataFrame operations that scale with the number of regions and
stations.
"""

__version__ = "0.1.0"
