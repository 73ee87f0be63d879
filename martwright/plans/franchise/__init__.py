"""Franchise point-of-sale (POS) transactions."""
