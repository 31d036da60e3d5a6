"""Data quality reports for the raw sources and the stored series."""
