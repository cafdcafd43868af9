"""Readers for warehouse releases, files and databases, and writers for job output."""
