"""Churn models fitted with MLlib, and tools for model explainability."""
