"""Cleaning rules for units, tags, instructions and nutrients as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import py_strip, title_case
from larder.rules import NUTRIENTS, UNIT_ALIASES

def unit_alias_map(aliases: dict[str, str] = UNIT_ALIASES) -> Column:
    return F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])


def normalize_unit(raw: Column, aliases: dict[str, str] = UNIT_ALIASES) -> Column:
    """Strip; blank gives null; else the exact alias, the alias of the
    lower-cased text, or the lower-cased text."""
    stripped = py_strip(raw)
    lowered = F.lower(stripped)
    m = unit_alias_map(aliases)
    return F.when(
        raw.isNotNull() & (stripped != ""),
        F.coalesce(F.try_element_at(m, stripped), F.try_element_at(m, lowered), lowered),
    )


def normalize_tags(raw: Column, lowercase: bool) -> Column:
    """Comma-joined tags to a clean array: strip, title-case (cuisines) or
    lower-case (diets), drop blanks and later repeats. Null gives []."""
    pieces = F.split(F.coalesce(raw, F.lit("")), ",")
    cleaned = F.transform(pieces, lambda p: F.lower(py_strip(p)) if lowercase else title_case(py_strip(p)))
    return F.array_distinct(F.filter(cleaned, lambda p: p != ""))


def instructions_text(groups: Column) -> Column:
    """The stripped, non-blank steps of all instruction groups joined with one
    space, in array order; null when no step remains."""
    steps = F.flatten(
        F.transform(F.coalesce(groups, F.array()), lambda g: F.coalesce(g["steps"], F.array()))
    )
    texts = F.filter(F.transform(steps, lambda s: py_strip(s["step"])), lambda t: t.isNotNull() & (t != ""))
    return F.when(F.size(texts) > 0, F.array_join(texts, " "))


def round_half_even(value: Column, scale: int = 1, precision: int = 20) -> Column:
    """Decimal rounding to ``scale`` places with ties to the even digit."""
    return F.bround(value, scale).cast(f"decimal({precision},{scale})")


def round_half_up(value: Column, scale: int = 2, precision: int = 20) -> Column:
    """Decimal rounding with ties away from zero."""
    return F.round(value, scale).cast(f"decimal({precision},{scale})")


def rounded_nutrients(nutrients=NUTRIENTS) -> list[Column]:
    return [round_half_even(F.col(c)).alias(c) for c in nutrients]


def invalid_reason(title: Column, nutrients=NUTRIENTS) -> Column:
    """'blank_title' if the stripped title is null or empty; else
    'negative_nutrient' if any nutrient rounded half-even to one decimal is
    below zero; else null. Null nutrients pass."""
    negative = F.lit(False)
    for c in nutrients:
        negative = negative | F.coalesce(F.bround(F.col(c), 1) < 0, F.lit(False))
    stripped = py_strip(title)
    return F.when(stripped.isNull() | (stripped == ""), F.lit("blank_title")).when(
        negative, F.lit("negative_nutrient")
    )
