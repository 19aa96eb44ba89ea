"""Spark ML models trained on historical connections and statements."""
