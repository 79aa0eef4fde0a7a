"""Column expressions shared by the operators."""

from riskbands.functions.scalars import (
    dollar_value,
    file_stem,
    strip_blank,
    to_basis_points,
)

__all__ = ["dollar_value", "file_stem", "strip_blank", "to_basis_points"]
