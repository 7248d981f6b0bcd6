"""Long-running Structured Streaming jobs: log ingest and minute rollups."""
