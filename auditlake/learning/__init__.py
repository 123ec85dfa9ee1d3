"""Prediction, recommendation and clustering models fitted to the register with Spark ML and SQL."""
