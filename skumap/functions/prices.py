"""Rupee price parsing, banding and rounding as Spark Column expressions.

Prices arrive as free text (``₹1,39,900``, `` 1099 ``, ``call for price``).
Parsing is strict: after removing rupee signs and commas and trimming white
space, the text must be a plain decimal or scientific number, otherwise the
price is null. A bare cast would accept ``12d`` or ``nan``, and NaN sorts above
every number in Spark, so an unguarded cast would tier junk as Premium.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skumap.functions.util import as_column

# Characters removed before parsing: the rupee sign and the thousands separator.
CURRENCY_CHARS = "₹,"
# White space trimmed at both ends: space, tab and line breaks.
TRIM_CHARS = " \t\n\r"
# A parseable price: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Java regex, anchored at the very end with \z.
PRICE_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Client B price tiers by rupee amount: Value below 2000, Mid-Range from 2000
# to 8000 with both ends included, Premium above 8000.
VALUE_BELOW = 2000
PREMIUM_ABOVE = 8000


def strip_currency(col) -> Column:
    """Cast to string and remove every rupee sign and comma."""
    return F.translate(as_column(col).cast("string"), CURRENCY_CHARS, "")


def price_text(col) -> Column:
    """The price text as it is parsed: currency removed, white space trimmed."""
    return F.btrim(strip_currency(col), F.lit(TRIM_CHARS))


def parse_price(col) -> Column:
    """Parse a rupee price to double; null when the text is not a plain number."""
    text = price_text(col)
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast("double"))


def parse_price_decimal(col) -> Column:
    """The price that :func:`parse_price` accepts, taken from its text as an exact decimal.

    It has nine decimals, further ones are rounded half away from zero. Null when more than 29
    digits precede the point. Sums of such prices are exact, whatever their order.
    """
    return F.when(parse_price(col).isNotNull(), price_text(col).try_cast("decimal(38,9)"))


def price_band(price) -> Column:
    """Client B tier of a parsed price; null stays null."""
    p = as_column(price)
    return (
        F.when(p < VALUE_BELOW, F.lit("Value"))
        .when(p.between(VALUE_BELOW, PREMIUM_ABOVE), F.lit("Mid-Range"))
        .when(p > PREMIUM_ABOVE, F.lit("Premium"))
    )


def round_money(col) -> Column:
    """Round to two decimals, ties to even, the way report figures are printed.

    ``rint(x * 100) / 100`` gives 0.12 for 0.125 and 1.01 for 1.015, where
    ``F.round`` rounds half up and ``F.bround`` rounds the exact decimal value.
    """
    return F.rint(as_column(col) * 100) / 100
