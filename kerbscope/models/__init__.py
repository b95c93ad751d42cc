"""Modelling jobs: zones, time profiles, predictions, forecasts and estimates."""
