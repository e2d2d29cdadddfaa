"""Queries and jobs wired from the operators."""
