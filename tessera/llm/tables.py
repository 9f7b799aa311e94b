"""Small lookup tables inside expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup_array(values: Sequence[float], kind: str = "double") -> Column:
    """``values`` as one constant array column; for tables whose size a parameter fixes."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")
