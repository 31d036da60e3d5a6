"""Writers for landing zone JSON files, Parquet datasets and tables with atomic commits."""
