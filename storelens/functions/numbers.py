"""Numeric expressions: text-to-number parsing, NaN handling and rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from storelens.functions.text import WS_CLASS

# A decimal number with optional sign, fraction and exponent, surrounded by optional
# white space. Group 1 is the number itself.
DECIMAL_TEXT = (rf"(?U)^[{WS_CLASS}]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
                rf"[{WS_CLASS}]*$")

# Characters deleted before a currency amount is parsed.
CURRENCY_CHARS = ",$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_text(c, currency: bool = True) -> Column:
    """Parse text as a double; null when it is not a plain decimal number.

    With ``currency`` every ``,`` and ``$`` is deleted first, so ``$1,000`` is 1000.0.
    Spark's own cast would also accept forms such as ``1d`` or ``0x1p3``; the
    pattern guard rejects them.
    """
    c = _col(c)
    text = F.translate(c, CURRENCY_CHARS, "") if currency else c
    return F.when(text.rlike(DECIMAL_TEXT),
                  F.regexp_extract(text, DECIMAL_TEXT, 1).try_cast("double"))


def number_value(df: DataFrame, name: str) -> Column:
    """A column as double: text only where it is a plain decimal number, else null."""
    c = F.col(f"`{name}`")
    return parse_decimal_text(c, currency=False) if isinstance(df.schema[name].dataType, StringType) else c.cast("double")


def nan_to_null(c) -> Column:
    """NaN becomes null; other values, null included, are unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def round_half_even(c, places: int = 2) -> Column:
    """Round as NumPy does: scale, round half to even on the binary value, unscale."""
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)
