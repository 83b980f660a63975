"""Lazy query plans for sales, products and the revenue report, shared by all jobs."""
