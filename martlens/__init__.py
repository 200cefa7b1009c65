"""martlens: exploratory analysis of a retail sales star schema on Apache Spark.

The library loads and validates four tables (orders, products, shipments and
sales lines), then answers questions about totals, duplicates, shipping delay
and cost, product margins, top-N rankings, customer cohorts, running totals,
shares, tiles, yearly pivots, histograms and gaps in dates or identifiers.
Every analysis is a plain function from DataFrames to a DataFrame, so that
Catalyst plans the whole job and the work runs distributed on the cluster.
"""

from martlens.schema import Star

__all__ = ["Star"]
