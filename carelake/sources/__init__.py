"""Readers for the stored record tables, the landing CSV lines and the alert feed."""
