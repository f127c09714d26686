"""Spark runtime utilities for all jobs: sessions, shared storage and common helpers."""
