"""Multi-step batch jobs: the KPI batch run, publishing, loading and backfills."""
