"""Data sources and sinks: files, topics, warehouse tables and saved models."""
