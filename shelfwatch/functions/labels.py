"""Split a displayed product label into shelf price, product name and pack text.

A label reads like ``Cola Zero Can 12 Pack (330 ml), €9.00``. The price is the
first euro amount with exactly two decimals anywhere in the label; the name is
the text before the first comma; the pack is the first parenthesised text of
the name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.text import WS, first_match, strip

# Euro sign, at most one white-space character, ASCII digits, a dot and two
# digits. Amounts such as "€3" or "€1,299.00" carry no price.
PRICE_PATTERN = rf"(?U)€[{WS}]?([0-9]+\.[0-9]{{2}})"
# The first parenthesised text of at least one character.
PACK_PATTERN = r"\(([^)]+)\)"


def label_price(label: Column, pattern: str = PRICE_PATTERN) -> Column:
    """Shelf price in the label as a double, or NULL when it shows none."""
    return first_match(label, pattern).try_cast("double")


def label_name(label: Column) -> Column:
    """Text before the first comma, stripped; the whole label when it has no comma."""
    return F.when(label.contains(","), strip(F.substring_index(label, ",", 1))).otherwise(label)


def name_pack(name: Column, pattern: str = PACK_PATTERN) -> Column:
    """First parenthesised text of the name, stripped; NULL when there is none."""
    return strip(first_match(name, pattern))


def parse_label_columns(label: Column) -> dict[str, Column]:
    """``name``, ``pack`` and ``base_price`` column expressions for a label column."""
    name = label_name(label)
    return {"name": name, "pack": name_pack(name), "base_price": label_price(label)}
