"""Shared utilities for corpus operators: column and array helpers, hashing, and document blocks."""
