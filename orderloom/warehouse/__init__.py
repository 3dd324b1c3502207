"""Warehouse tables of clean orders: monthly partitions, incremental loads and the current state of each order."""
