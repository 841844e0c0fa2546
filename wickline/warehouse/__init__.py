"""Warehouse tables, the run ledger and report views."""
