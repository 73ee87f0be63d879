"""Readers and writers for incoming files, databases, stored tables and scratch space."""
