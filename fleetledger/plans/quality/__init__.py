"""Data-quality jobs: reject logs, cleaning summaries, audits and profiles."""
