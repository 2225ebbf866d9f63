"""Relational and model operators over incident DataFrames."""
