"""Readers for the event and report tables, and SQL over them."""
