"""The model layers (staging, unified, marts) and their data quality checks."""
