"""Forecasting, prediction and clustering jobs. Each job trains on one part of the data and returns
predictions for another alongside the actual values, so accuracy can be evaluated from the output.
"""
