"""Runnable jobs, grouped by area. Each job takes `(spark, data_dir, ...)` and returns a DataFrame.

Jobs whose result can be expressed in plain SQL have a `.sql` file of the same name alongside them.
"""
