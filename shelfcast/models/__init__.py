"""MLlib demand models: boosted-tree point models, a calibrated quantile model and their recursive forecast."""
