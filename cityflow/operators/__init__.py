"""Reusable DataFrame operators that stay skew-safe at scale."""
