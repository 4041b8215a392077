"""Taxi trip and fuel price reports, implemented as DataFrame transformations."""
