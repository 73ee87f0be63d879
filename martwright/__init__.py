"""Retail and web-event analytics on PySpark.

The packages are layered in this order:

``functions``  column expressions: parsing, text, money, dates, collections
``sources``    readers and writers for files, databases and tables
``operators``  DataFrame operations that handle key skew
``plans``      reports and cleaning rules for each business domain
``jobs``       batch jobs that ingest files and write tables
``streaming``  jobs that update tables incrementally as files arrive
"""
