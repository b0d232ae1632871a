"""Staging views, intermediate views and marts built on the raw table."""
