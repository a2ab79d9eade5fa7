"""Core DataFrame transformations for parsing, merging, deployment cycles and reports."""
