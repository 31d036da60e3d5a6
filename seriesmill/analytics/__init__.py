"""Dashboard metrics, statistics and forecasts computed from the stored series."""
