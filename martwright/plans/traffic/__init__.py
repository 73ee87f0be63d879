"""Web traffic: pages, devices, event types and sessions."""
