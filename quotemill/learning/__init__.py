"""Models trained on price bars: forecasts, sector predictions, segments and anomaly scores."""
