"""Readers for stored tables, CSV deliveries and relational databases."""
