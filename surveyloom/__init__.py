"""surveyloom: analytics for a weekly questionnaire of drivers, on Spark.

Loads questionnaire responses into typed, week-keyed tables and computes the
satisfaction, NPS, market-share, incentive-funnel and cost reports as lazy
Spark DataFrames.
"""

__version__ = "0.1.0"
