"""Readers for the input tables, exported sheets and landed report responses."""
