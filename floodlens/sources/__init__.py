"""Readers for landed tables, API payloads and raster tiles, and table sinks."""
