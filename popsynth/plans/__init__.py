"""Fitted distribution tables and the household generation stages."""
