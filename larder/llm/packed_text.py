"""Texts as compressed binary columns, which shuffles move at a third of the size."""

from __future__ import annotations

import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F


def packed_texts(texts: pd.Series) -> pd.Series:
    """The UTF-8 bytes of each text, compressed; null stays null."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return pd.Series([None if t is None or t != t else compress(t.encode("utf-8", "replace")) for t in texts], dtype=object)


def packed(text: Column) -> Column:
    """The UTF-8 bytes of a text column, compressed; null stays null."""

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        return packed_texts(texts)

    return pack(text.cast("string"))


def unpacked(values: pd.Series) -> list[str | None]:
    """The texts of one batch of such a column."""
    expand = zstandard.ZstdDecompressor().decompress
    return [None if v is None or v != v else expand(v).decode("utf-8") for v in values]
