"""Warehouse tables: the year-partitioned history and the star schema."""
