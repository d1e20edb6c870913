"""Model rows, encoders, splits, MLlib fits, the forest search and metrics."""
