"""Storage for results: lake zones, warehouse tables, incremental tables and scratch space."""
