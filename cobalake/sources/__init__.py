"""Readers that turn landed bytes and text into DataFrames."""
