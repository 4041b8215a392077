"""Structured Streaming jobs that incrementally update stored tables.

Out-of-order rows are never dropped, so results are independent of micro-batch boundaries and
restarts.
"""
