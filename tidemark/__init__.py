"""tidemark: subscription-revenue analytics on Spark.

Turns raw account, subscription, invoice and exchange-rate tables into
monthly-recurring-revenue (MRR) facts, revenue reports and data-quality
reports.  Every transform is a plain ``DataFrame -> DataFrame`` function
built from Spark's own operators, so Catalyst plans each query end to end.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
