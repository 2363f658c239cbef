"""Ingredient names cleaned by rules that a table holds.

Raw names carry shopping remarks, amounts and bits of instructions. The table
``name_rules`` lists the words to look for, in order of use: ``prefix`` words
that may stand before a name, ``marker`` texts that begin a remark, and the
``opening``, ``unit`` and ``phrase`` texts of entries that are no names. This
module turns its rows into column expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import WS


@dataclass(frozen=True)
class NameRules:
    """(kind, text) pairs in order of use, and the lengths that a name may have."""

    words: tuple[tuple[str, str], ...] = ()
    shortest: int = 3
    longest: int = 60

    @classmethod
    def read(cls, table: DataFrame | None) -> NameRules:
        """The rules of a ``name_rules`` table (rule_id, kind, pattern); without one, only the general rules hold."""
        if table is None:
            return cls()
        rows = table.where(F.col("kind").isNotNull() & (F.col("pattern") != "")).orderBy("rule_id").collect()
        return cls(tuple((r["kind"], r["pattern"].lower()) for r in rows))

    def any_of(self, kind: str) -> str | None:
        """A pattern for any text of one kind; None if there is none."""
        texts = [re.escape(text) for k, text in self.words if k == kind]
        return f"(?:{'|'.join(texts)})" if texts else None


def _repaired(text: Column, rules: NameRules) -> Column:
    """Rules 2 to 5: the name within the text."""
    prefix, marker = rules.any_of("prefix"), rules.any_of("marker")
    cuts = [
        f"^{prefix}+" if prefix else None,
        f"{marker}.*$" if marker else None,
        r" *[,;:(\[].*$| -.*$|- .*$",
        r"[- ]+[0-9]+ ?[a-z]*$",
    ]
    for cut in cuts:
        if cut:
            text = F.regexp_replace(text, F.lit(cut), F.lit(""))
    return F.trim(text)


def _reject_reason(text: Column, name: Column, rules: NameRules) -> Column:
    """Rules 6 to 14: the first that applies; null for a good name."""
    tests = [
        ("empty", F.coalesce(name, F.lit("")) == ""),
        ("opening", _matches(name, "^", rules.any_of("opening"))),
        ("unit", _matches(name, "^", rules.any_of("unit"))),
        ("phrase", _matches(text, "", rules.any_of("phrase"))),
        ("amount", name.rlike("[0-9]")),
        ("symbol", name.rlike("[=%&]| /|/ |-or-")),
        ("stray_letter", name.rlike("^. ")),
        ("too_short", F.length(name) < rules.shortest),
        ("too_long", F.length(name) > rules.longest),
    ]
    reason = F.when(tests[0][1], F.lit(tests[0][0]))
    for label, test in tests[1:]:
        reason = reason.when(test, F.lit(label))
    return reason


def _matches(text: Column, before: str, pattern: str | None) -> Column:
    return text.rlike(before + pattern) if pattern else F.lit(False)


def with_clean_names(df: DataFrame, raw: str, rules: NameRules, name: str = "name", reason: str = "reject_reason") -> DataFrame:
    """``df`` with the cleaned name of column ``raw`` and the reason if it has none; exactly one of the two is null.

    Fourteen rules apply in order. Repairs: (1) lower case, single spaces, no
    quotes; (2) words before the name go; (3) the text ends at the first marker,
    (4) at a comma, bracket or spaced dash, and (5) before a closing amount.
    Rejections: (6) nothing left, (7) an opening or (8) a unit of the table,
    (9) a phrase of the table anywhere in the text, (10) an amount, (11) a
    symbol, (12) a stray letter, (13) too short, (14) too long.
    """
    text, short = f"__{name}_text", f"__{name}_short"
    plain = F.trim(F.regexp_replace(F.regexp_replace(F.lower(F.col(raw)), F.lit('"'), F.lit("")), F.lit(f"{WS}+"), F.lit(" ")))
    found = df.withColumn(text, plain).withColumn(short, _repaired(F.col(text), rules))
    found = found.withColumn(reason, _reject_reason(F.col(text), F.col(short), rules))
    found = found.select(*df.columns, F.when(F.col(reason).isNull(), F.col(short)).alias(name), reason)
    # A later filter on these columns would be pushed down and repeat every pattern;
    # it cannot pass below a generator that makes the columns it reads.
    return found.select(F.inline(F.array(F.struct(*[F.col(c) for c in found.columns]))))
