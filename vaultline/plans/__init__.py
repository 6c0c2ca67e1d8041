"""Multi-step jobs: sinks, log ingestion, refreshes and the nightly build."""
