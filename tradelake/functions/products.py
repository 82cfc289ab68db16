"""Column functions for eight-digit customs product codes, whose first two digits identify the chapter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def product_code() -> Column:
    """Coalesce the three columns that the source has used for the product code. '' is not treated as null."""
    return F.coalesce("concm", "co_ncm", "ncm")


def chapter(code: Column | str) -> Column:
    """Return the first two characters of a product code, without validating them."""
    return F.substring(code, 1, 2)


def is_valid_product_code(code: Column) -> Column:
    """Check whether a product code is exactly eight ASCII digits."""
    return code.rlike(r"\A[0-9]{8}\z")
