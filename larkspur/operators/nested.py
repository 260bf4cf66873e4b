"""Nested data: JSON documents in columns, struct paths, arrays and full flattening."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stands after the text when it is parsed, so that nothing else can.
_END = "end of text"


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing a costly value once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _typed(value: Column, kind: T.DataType) -> Column:
    """A JSON value as ``kind``, each part by itself: what does not fit is NULL and leaves the rest as it is."""
    if isinstance(kind, T.StructType):
        return _once(value, lambda v: F.when(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.struct(
            *[_typed(F.try_variant_get(v, f'$["{f.name}"]', "variant"), f.dataType).alias(f.name) for f in kind.fields])))
    if isinstance(kind, T.ArrayType):
        return F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda v: _typed(v, kind.elementType))
    if isinstance(kind, T.MapType):
        return F.transform_values(F.try_variant_get(value, "$", "map<string,variant>"), lambda _k, v: _typed(v, kind.valueType))
    text = F.try_variant_get(value, "$", "string")
    return text if isinstance(kind, T.StringType) else text.try_cast(kind)


def json_value(text: Column) -> Column:
    """The JSON value that the whole text is, as a variant; NULL for anything else.

    Cut-off or NULL text, single quotes, a field given twice and text after
    the value give NULL. Binary input is decoded as UTF-8.
    """
    # The text must be the first of two array elements: more text after the value breaks the array or shifts its end.
    parsed = F.try_parse_json(F.concat(F.lit("["), text.cast("string"), F.lit(f',"{_END}"]')))
    return _once(F.try_variant_get(parsed, "$", "array<variant>"), lambda both: F.when(
        (F.size(both) == 2) & (F.try_variant_get(F.get(both, 1), "$", "string") == _END), F.get(both, 0)))


def parse_json_object(text: Column, schema: T.StructType | str) -> Column:
    """Parse JSON text into a struct; NULL unless the whole text is one valid JSON object (see :func:`json_value`).

    A value that does not fit its declared type is NULL alone; numbers, arrays
    and objects read as text keep their compact JSON form.

    The text is parsed once for this column. To read several fields, select
    the struct under a name first and its fields in a second projection.
    """
    return _typed(json_value(text), T._parse_datatype_string(schema) if isinstance(schema, str) else schema)


def json_rows(df: DataFrame, array_col: str, keep: Sequence[str] = (), outer: bool = False) -> DataFrame:
    """One row per element of an array of structs (a lateral join).

    Rows with an empty or NULL array vanish, unless ``outer`` keeps them once
    with NULL element fields.
    """
    gen = F.inline_outer if outer else F.inline
    return df.select(*keep, gen(F.col(array_col)))


def element(array: Column, index: int) -> Column:
    """Element ``index`` (0-based) of an array; NULL when out of range or the array is NULL."""
    return F.get(array, index)


def explode_pairs(df: DataFrame, id_col: str, array_col: str, out: str = "element") -> DataFrame:
    """One (id, element) row per array element; empty and NULL arrays give no row."""
    return df.select(id_col, F.explode(F.col(array_col)).alias(out))


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Flatten until no struct or array column remains.

    Struct fields become ``parent<sep>child`` columns in place; each array is
    exploded into one row per element, keeping a row with NULL for an empty
    or NULL array, so sibling arrays cross. Maps are left alone. A derived name
    that already exists raises instead of overwriting a column.
    """
    while True:
        fields = df.schema.fields
        structs = [f for f in fields if isinstance(f.dataType, T.StructType)]
        if structs:
            names = [f.name for f in fields]
            cols: list[Column] = []
            for f in fields:
                if not isinstance(f.dataType, T.StructType):
                    cols.append(_quoted(f.name))
                    continue
                for child in f.dataType.fields:
                    new = f"{f.name}{sep}{child.name}"
                    if new in names:
                        raise ValueError(f"flattening {f.name!r} would overwrite column {new!r}")
                    names.append(new)
                    cols.append(_quoted(f.name).getField(child.name).alias(new))
            df = df.select(*cols)
            continue
        arrays = [f for f in fields if isinstance(f.dataType, T.ArrayType)]
        if not arrays:
            return df
        target = arrays[0].name
        df = df.select(*[F.explode_outer(_quoted(f.name)).alias(f.name) if f.name == target
                         else _quoted(f.name) for f in fields])
