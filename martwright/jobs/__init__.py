"""Batch jobs that load input files into tables. Each is idempotent, so reruns do not duplicate rows.

Scheduling, retries and alert delivery are left to the orchestrator.
"""
