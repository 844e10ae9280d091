"""Rule-based product classification from listing names.

Each rule list is tested in order on the lower-cased text by substring, and
the first rule that matches wins. The lists are arguments, so the same job can
serve another product category.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.text import contains_any

Rules = list[tuple[str, tuple[str, ...]]]

# Sugar class: "zero" or "no sugar" means zero; "diet" or "light" means diet;
# anything else is full sugar.
SUGAR_RULES: Rules = [("zero", ("zero", "no sugar")), ("diet", ("diet", "light"))]
SUGAR_DEFAULT = "full"

# Variant, flavour first: cherry, vanilla, zero, diet; otherwise Original.
VARIANT_RULES: Rules = [
    ("Cherry", ("cherry",)),
    ("Vanilla", ("vanilla",)),
    ("Zero Sugar", ("zero",)),
    ("Diet Coke", ("diet",)),
]
VARIANT_DEFAULT = "Original"

# Flavoured listings are kept out of the like-for-like spread.
FLAVOUR_WORDS: tuple[str, ...] = ("cherry", "vanilla")

# Container from name and pack text: can, then glass, otherwise PET.
CONTAINER_RULES: Rules = [("Can", ("can",)), ("Glass", ("glass",))]
CONTAINER_DEFAULT = "PET"


def classify(text: Column, rules: Rules, default: str) -> Column:
    """First matching rule's label for the lower-cased text, else ``default``."""
    lowered = F.lower(text)
    expr = None
    for label, words in rules:
        cond = contains_any(lowered, words)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def sugar_class(name: Column, rules: Rules = SUGAR_RULES, default: str = SUGAR_DEFAULT) -> Column:
    return classify(name, rules, default)


def variant(name: Column, rules: Rules = VARIANT_RULES, default: str = VARIANT_DEFAULT) -> Column:
    return classify(name, rules, default)


def is_flavoured(name: Column, words: tuple[str, ...] = FLAVOUR_WORDS) -> Column:
    return contains_any(F.lower(name), words)


def container(name: Column, pack: Column, rules: Rules = CONTAINER_RULES,
              default: str = CONTAINER_DEFAULT) -> Column:
    """Container from the name followed by a space and the pack text (NULL as '')."""
    blob = F.concat(name, F.lit(" "), F.coalesce(pack, F.lit("")))
    return classify(blob, rules, default)
