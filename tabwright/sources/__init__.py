"""Readers, writers and the shared working directory."""
