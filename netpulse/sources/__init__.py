"""Readers of the input tables and raw text exports, writers of result tables, and
synthetic edge generators."""
