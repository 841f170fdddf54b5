"""Raw layer ingestion: source table snapshots, file loads and change feeds."""
