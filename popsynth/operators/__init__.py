"""Reusable table operators: weighted shares, centres, lookups and sampling."""
