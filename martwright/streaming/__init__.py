"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job takes a ``checkpoint_dir`` on shared storage and returns its running query. By default, a query
processes the available input and stops, resuming from its checkpoint on restart. Pass an ``interval``
to keep it running. No watermark is used, so late events are never dropped.
"""
