"""Predictive models for giving and email opens.

Except for lifetime value, each model uses only data from before the prediction period and returns predictions
alongside actuals. Run a model on a past period to backtest it, or on the upcoming period to forecast.
"""
