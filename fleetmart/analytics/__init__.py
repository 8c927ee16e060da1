"""Operational analytics on metrics, alerts, traffic and inventory."""
