"""Audit Indian tax deducted at source (TDS) with Spark.

Three figures are compared per vendor and month: the tax *calculated* from expense lines and rules, the tax
*booked* in the accounts, and the tax *filed* in quarterly returns.
"""

__version__ = "0.1.0"
