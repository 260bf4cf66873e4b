"""Text expressions: slicing around a delimiter, blanks, splitting, trimming.

Slices follow the convention of the relational scripts this library replaces:
a slice that comes out empty is NULL, so ``before("Bo", " ")`` is NULL rather
than ``""``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TO_END = 2**31 - 1  # substring length meaning "to the end"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def blank_to_null(c: Column | str) -> Column:
    """Empty or all-space text becomes NULL; other values stay untrimmed."""
    c = _col(c)
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)


def before(c: Column | str, sep: str) -> Column:
    """Text before the first ``sep``; NULL when ``sep`` is absent or the slice is empty."""
    c = _col(c)
    idx = F.instr(c, sep)
    return F.nullif(F.when(idx > 0, c.substr(F.lit(1), idx - 1)), F.lit(""))


def after(c: Column | str, sep: str) -> Column:
    """Text after the first ``sep``; NULL when ``sep`` is absent or the slice is empty."""
    c = _col(c)
    idx = F.instr(c, sep)
    return F.nullif(F.when(idx > 0, c.substr(idx + len(sep), F.lit(_TO_END))), F.lit(""))


def split_list(c: Column | str, sep: str) -> Column:
    """Split at every literal ``sep`` (not a regex); NULL stays NULL, empty pieces stay."""
    return F.split(_col(c), "\\Q" + sep + "\\E", -1)


def concat_text(*cols: Column | str) -> Column:
    """Concatenate, skipping NULL parts (NULL only when every part is NULL)."""
    parts = [_col(c) for c in cols]
    return F.when(F.coalesce(*parts).isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws("", *parts))
