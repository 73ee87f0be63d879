"""Transform raw customers, products, orders and web events into clean, typed tables."""
