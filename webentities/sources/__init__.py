"""Readers and writers for archives, tables, text lines, taggers and models."""
