"""Pack quantities and the normalised price per litre.

Multipacks and singles become comparable by dividing the shelf price by the
volume of the whole pack. Volumes are rounded to 4 places and prices per litre
to 2, each from the exact binary value of the double with ties to even; the
price is divided by the already rounded volume.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.text import WS, first_match

# "Twin Pack" in any case, with optional white space, means two units.
TWIN_PATTERN = rf"(?iU)twin[{WS}]*pack"
# Otherwise ASCII digits, optional white space and "pack" give the count.
COUNT_PATTERN = rf"(?iU)([0-9]+)[{WS}]*pack"
# Unit size: digits and dots, optional white space, then ml or l as a whole word.
SIZE_PATTERN = rf"(?iU)([0-9.]+)[{WS}]*(ml|l)(?![\p{{L}}\p{{N}}_])"


def pack_count(name: Column) -> Column:
    """Units in the pack: 2 for a twin pack, N for "N pack", else 1."""
    return F.when(name.rlike(TWIN_PATTERN), F.lit(2)).otherwise(
        F.coalesce(first_match(name, COUNT_PATTERN).try_cast("int"), F.lit(1)))


def unit_litres(name: Column) -> Column:
    """Unit size in litres from the first size in the name; NULL when absent or unreadable."""
    value = first_match(name, SIZE_PATTERN, 1).try_cast("double")
    divisor = F.when(F.lower(F.regexp_extract(name, SIZE_PATTERN, 2)) == "ml", F.lit(1000.0)).otherwise(F.lit(1.0))
    return value / divisor


def round_binary_half_even(x: Column, places: int) -> Column:
    """Round a double by its exact binary value, ties to even, as decimal text does."""
    pattern = "0." + "0" * places
    return F.call_function("format_number", x, F.lit(pattern)).try_cast("double")


def total_litres(unit: Column, count: Column) -> Column:
    """Volume of the whole pack to 4 places; NULL when the unit size is NULL or 0."""
    return round_binary_half_even(F.nullif(unit, F.lit(0.0)) * count, 4)


def unit_price(price: Column, litres: Column) -> Column:
    """Price per litre to 2 places; NULL when price or volume is NULL or 0."""
    return round_binary_half_even(F.try_divide(F.nullif(price, F.lit(0.0)), F.nullif(litres, F.lit(0.0))), 2)
