"""Batch jobs: operators chained between sources and sinks, safe for a scheduler to rerun."""
