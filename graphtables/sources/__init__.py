"""Readers for the graph tables and raw text exports, and text sinks."""
