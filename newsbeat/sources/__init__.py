"""Readers for the landed tables, the message topic and the training corpus."""
