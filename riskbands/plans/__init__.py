"""Risk jobs composed from the operators."""
