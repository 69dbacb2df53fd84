"""Parsers that turn raw lines and page files into typed tables."""
