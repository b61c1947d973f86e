"""Reports and batch jobs over receipts, receipt lines and corrections.

Every report is a function of DataFrames returning a lazy DataFrame; every
``*_job(spark, tables_dir, ...)`` function opens the raw tables below a
folder (``receipts``, ``receipt_items``, ``receipt_changes``) and runs one
report over them.
"""
