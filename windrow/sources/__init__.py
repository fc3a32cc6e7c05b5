"""Readers for input tables and station files, and writers for job output tables."""
