"""Readers for the catalogue tables and raw delivery lines."""
