"""The analyses, one module per dataset.

Each analysis is a function from DataFrames to a DataFrame that only extends
the logical plan.  Functions ending in ``_job`` take ``(spark, root, ...)``,
read the tables stored under ``root`` and run the analysis over all of them.
"""
