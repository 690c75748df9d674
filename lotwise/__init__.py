"""lotwise: a Spark-native warehouse for land lots sold on instalments.

The library lands raw ERP extracts (cleaning, masking and validating them),
values settlements, receivables and payables, computes each sale's received,
open and overdue balances, publishes a star schema of sales, customers,
sellers, lots and locations, and segments customers by price paid per m2
with k-means.  Every step is a function from DataFrames to a DataFrame, so
Catalyst plans the whole chain and the work stays on the executors.
"""

from lotwise.config import Settings

__all__ = ["Settings"]
