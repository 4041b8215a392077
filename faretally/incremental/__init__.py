"""Persisted tables with incremental batch updates that can be safely interrupted at any point."""
