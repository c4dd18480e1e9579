"""Structured Streaming jobs that fold the late-arriving play feed into the KPI tables."""
