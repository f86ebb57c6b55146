"""cadastra: company-registry analytics on Spark.

Turns raw company-registry extracts into standardized staging tables,
company-grain dimensions, an active-company fact, a type 2 capital
history and a data-quality report, all as DataFrame jobs.
"""
