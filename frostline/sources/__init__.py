"""Readers for the stored topics and dimension documents."""
