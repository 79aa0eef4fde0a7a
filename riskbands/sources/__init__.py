"""Readers and writers: returns files, quote files, fund configs, reports."""

from riskbands.sources.portfolios import holdings_table
from riskbands.sources.returns_files import (
    parse_return_lines,
    read_returns_csv,
    read_text_lines,
    write_returns_csv,
)

__all__ = [
    "holdings_table",
    "parse_return_lines",
    "read_returns_csv",
    "read_text_lines",
    "write_returns_csv",
]
