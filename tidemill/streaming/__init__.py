"""Base classes for streaming jobs, and utilities to replay recorded streams through them."""
