"""Continuously maintained results over arriving order data."""
