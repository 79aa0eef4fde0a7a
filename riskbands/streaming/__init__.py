"""Incremental maintenance of current quotes and daily returns."""
