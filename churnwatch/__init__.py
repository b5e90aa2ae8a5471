"""churnwatch: churn modelling and drift monitoring on Spark DataFrames.

The library cleans raw monthly subscriber extracts, splits customers
reproducibly into train and test, fits a categorical and numeric encoding on
train rows only, trains and evaluates logistic regression, measures drift with
the Population Stability Index, and scores encoded rows in batch or from a
request stream.  Every step is a DataFrame plan so Catalyst can prune columns,
push filters into the Parquet scan and combine aggregates map-side.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
