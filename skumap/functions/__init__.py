"""Column-level building blocks; every function returns a ``pyspark.sql.Column``."""

from skumap.functions.paths import (
    PATH_SEPARATOR,
    join_path,
    path_depth,
    path_level,
    split_label_path,
    split_tagged_path,
)
from skumap.functions.prices import (
    parse_price,
    price_band,
    price_text,
    round_money,
    strip_currency,
)
from skumap.functions.text import combined_text, contains_all, contains_any, fold_case

__all__ = [
    "PATH_SEPARATOR",
    "combined_text",
    "contains_all",
    "contains_any",
    "fold_case",
    "join_path",
    "parse_price",
    "path_depth",
    "path_level",
    "price_band",
    "price_text",
    "round_money",
    "split_label_path",
    "split_tagged_path",
    "strip_currency",
]
