"""Lease queries composed from functions, operators and sources."""
