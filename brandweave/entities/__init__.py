"""Shared business rules for products, matches, the dictionary and the master table, as DataFrame transformations."""
