"""Models trained on the action log: predictions, recommendations, segments and outlier scores."""
