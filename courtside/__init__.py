"""courtside: point-by-point tennis analytics on Spark.

Loads scorers' match and point logs, infers match winners and reduces the points
to one row per player per match (serve speed, direction and success, aces, double
faults, winners, errors, net and break points, return depth, rally length and
distance run), plus the cleaning, reporting, streaming and modelling jobs built
around that table.  Everything is expressed with DataFrame operations so that
Catalyst plans it and the work spreads over the cluster.
"""

__version__ = "0.1.0"
