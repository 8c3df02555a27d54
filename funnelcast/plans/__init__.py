"""Multi-step jobs: mart builds, incremental merges and day-by-day readouts."""
