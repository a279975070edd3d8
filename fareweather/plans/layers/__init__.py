"""Warehouse layers, from landed files to the exported mart."""
