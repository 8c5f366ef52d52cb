"""Jobs composed from the operators: ingestion, marts, replays, analytics."""
