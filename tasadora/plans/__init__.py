"""End-to-end batch jobs: read stored tables, transform, write idempotently."""
