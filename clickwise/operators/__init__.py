"""Analyses over the action log, as functions from DataFrames to a DataFrame."""
