"""DataFrame operators that the ingestion jobs and reports are built from."""
