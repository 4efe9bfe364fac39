"""Incrementally loaded tables and the change history derived from incoming reports."""
