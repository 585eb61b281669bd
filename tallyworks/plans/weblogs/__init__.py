"""Parsing and analysis of web server request timing logs."""
