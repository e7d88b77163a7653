"""flowlens: labelled network-flow analytics on Spark.

The package cleans raw connection logs of infected IoT devices into a
day-partitioned lake, loads them into flow and endpoint fact tables, joins
each flow's responder to IP lookup tables (network owner, location), checks
the warehouse, and reports traffic and attacks by country, label and owner.

Every operator is a plain function from DataFrames to a DataFrame, built
from Spark's own DataFrame and SQL operations so that Catalyst plans it and
the work spreads over the cluster.
"""

__version__ = "0.1.0"
