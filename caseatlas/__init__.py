"""caseatlas: Spark jobs for regional case, hospital-capacity and workforce data.

The package turns raw daily case files, a second county case feed, census
population tables, metro delineations, hospital lists and labor-area
employment sheets into area-by-day series, derived metrics, rankings, audits,
map exports and export comparisons.  Every step is a DataFrame transformation
so that Spark plans, partitions and shuffles the work.
"""

__all__ = ["session", "rules"]
