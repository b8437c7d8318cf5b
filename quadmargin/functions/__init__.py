"""Column expressions shared by the operators; all run inside the JVM."""

from quadmargin.functions.columns import (
    finite_vector,
    hash_uniform,
    normalized_label,
    source_key,
    utc_day,
)
from quadmargin.functions.linalg import bilinear_score, bilinear_score_from_columns, outer_products

__all__ = [
    "bilinear_score",
    "bilinear_score_from_columns",
    "finite_vector",
    "hash_uniform",
    "normalized_label",
    "outer_products",
    "source_key",
    "utc_day",
]
