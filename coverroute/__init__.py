"""coverroute: completions-over-expected analytics for charted passing plays, on Spark.

The library cleans charting tables (plays, players on plays, games, player points), builds the
pass-play model frame, fits a logistic mixed model for the chance of a completion as a
distributed Spark job, and reports completions over expected (COE) by coverage, route, team
and player, together with split-half stability checks, loaders, upserts and streaming jobs.

Every function takes DataFrames or paths as arguments and returns DataFrames; nothing reads a
fixed location.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
