"""Jobs that modify persisted state: ingestion, loading, backlog processing and maintenance."""
