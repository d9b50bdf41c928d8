"""Batch entry points. Each takes input paths and writes named tables to an output directory."""
