"""Models fitted to accident data: predictions, forecasts, topics and map points."""
