"""Claim and contract history across deliveries: current versions, changes and point-in-time queries."""
