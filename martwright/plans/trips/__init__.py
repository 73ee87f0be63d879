"""Taxi trips: demand, fares, anomalies and a fare model."""
