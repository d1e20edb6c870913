"""Column-level helpers: count parsing and the schedule-page extractor."""
