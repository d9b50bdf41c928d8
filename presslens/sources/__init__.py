"""Readers for tables and raw input files, and helpers for job output directories."""
