"""Forecasting model: a piecewise trend with seasonal, holiday and regressor terms.

Based on Taylor and Letham, "Forecasting at Scale" (The American Statistician, 2018). Spark
builds the features and the table of candidate fits, selects the best models and computes
predictions. Only the small per-fit linear algebra runs in NumPy, inside a task.
"""
