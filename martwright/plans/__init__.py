"""Reports and business rules, organized by domain.

Each package contains DataFrame transformations. Its ``queries`` module runs them on a directory
of raw tables, and its ``sql`` module provides equivalent reference SQL for the tests.
"""
