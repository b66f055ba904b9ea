"""curbside: ride dispatch and geo-proximity jobs on Spark DataFrames.

Cabs report positions and riders request rides as comma-separated trip
messages.  The jobs in this package decode those messages, join riders to
nearby cabs by great-circle distance, give each rider the nearest free cab in
arrival order without double booking, keep the available fleet up to date
round by round, and report on the result.  Everything runs as Spark
DataFrame / Structured Streaming plans; no external search index or lock
store is needed.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
