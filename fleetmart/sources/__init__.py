"""Readers that map external data to the raw layer's schemas."""
