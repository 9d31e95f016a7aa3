"""File ingestion and collection maintenance jobs, implemented as functions over DataFrames."""
