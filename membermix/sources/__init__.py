"""Readers and writers for source tables, warehouse tables and snapshots."""
