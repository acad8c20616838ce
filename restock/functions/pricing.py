"""Price expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def msrp(price: Column | str = "PurchasePrice", discount: Column | str = "DiscountPct") -> Column:
    """`price * (1 - discount)`.

    Named msrp after the pre-discount list price it was meant to recover, but the
    formula discounts the already-discounted paid price once more.  The feature keeps
    that definition, because trained models depend on it.
    """
    p = F.col(price) if isinstance(price, str) else price
    d = F.col(discount) if isinstance(discount, str) else discount
    return p * (F.lit(1.0) - d)


def price_sensitivity(discount: Column | str = "DiscountPct", msrp_col: Column | str = "msrp") -> Column:
    """`discount / msrp`; null when msrp is 0 or either input is null."""
    d = F.col(discount) if isinstance(discount, str) else discount
    m = F.col(msrp_col) if isinstance(msrp_col, str) else msrp_col
    return F.try_divide(d, m)
