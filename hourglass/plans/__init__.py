"""Queries and jobs over a folder of source tables, composed from the operators."""
