"""A trend, seasonality and holiday model per series: fitting, tuning, prediction and persisted state.

The model follows Taylor and Letham, "Forecasting at Scale" (2018).
"""
