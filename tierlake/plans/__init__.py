"""Layer pipelines (bronze, silver, gold, the daily run) and their configuration."""
