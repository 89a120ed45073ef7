"""Customer analytics on Spark.

Retail invoice lines become a clean transaction table, per-customer features,
dashboard aggregates, customer segments, CLV and churn models, explanations,
rule-based actions, an append-only audit log and stream scoring — all as
distributed DataFrame plans.
"""

__version__ = "0.1.0"
