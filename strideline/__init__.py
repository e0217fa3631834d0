"""strideline: athlete training-load analytics on Spark.

Raw wearable-sensor statistics, activity listings and roster payloads become a
clean daily table per athlete, calendar-aware rolling and exponentially weighted
load measures, acute:chronic workload ratios, load flags, and team and position
summaries, kept current by incremental refreshes. Every operator is a
DataFrame -> DataFrame function; jobs in ``strideline.plans.jobs`` wire them to
the landed tables.
"""

__version__ = "0.1.0"
