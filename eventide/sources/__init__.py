"""Table readers, adapters to ride points, and NDJSON folders in and out."""
