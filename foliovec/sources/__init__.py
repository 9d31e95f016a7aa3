"""Readers for tables, folders of files and export folders."""
