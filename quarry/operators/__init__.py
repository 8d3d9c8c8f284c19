"""Reusable DataFrame-to-DataFrame steps: filters, latest rows, dense ids, placement and blocks of baskets."""
