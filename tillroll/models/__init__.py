"""Spark ML jobs: leaf category prediction, store clustering and revenue forecasts."""
