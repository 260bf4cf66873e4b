"""Column expressions built from Spark's built-in functions.

Every helper returns a ``Column``; none is a Python UDF, so expressions stay
in the JVM, inside whole-stage codegen, and are safe under ANSI mode (they use
``try_*`` forms where Spark 4 would otherwise raise).
"""
from larkspur.functions.text import (
    after,
    before,
    blank_to_null,
    concat_text,
    split_list,
    trim_space,
)

__all__ = [
    "after", "before", "blank_to_null", "concat_text",
    
     "split_list", "trim_space",
]
