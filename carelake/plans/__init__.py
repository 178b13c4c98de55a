"""The named analyses: cohorts, operations, alerting, delivery and ingest."""
