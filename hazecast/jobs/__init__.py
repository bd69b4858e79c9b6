"""Idempotent batch jobs that modify warehouse tables. They are safe to rerun, including after an interruption."""
