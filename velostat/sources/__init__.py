"""Scans of the input tables and of landed feed documents."""
