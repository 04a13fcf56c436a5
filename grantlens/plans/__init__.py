"""Multi-step jobs that read the tables once and publish several datasets: ingest,
consolidation and incremental upsert, the audit run and the access review report."""
