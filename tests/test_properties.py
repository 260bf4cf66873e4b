"""Property tests: CSV round trips and flatten row counts on generated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from larkspur.operators.nested import flatten
from larkspur.sources.files import read_csv, write_csv

# Text with the characters CSV has to protect: separators, quotes, spaces,
# line breaks, and the empty string (kept apart from NULL).
TEXT = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\'\n\t;é\\')), max_size=8))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=20))
def test_csv_round_trip_is_exact(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv"))
    df = spark.createDataFrame(rows, "a string, b string")
    write_csv(df, path + "/out")
    back = read_csv(spark, path + "/out", schema=df.schema, multiline=True)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


ARRAY = st.one_of(st.none(), st.lists(st.integers(0, 9), max_size=4))


@SETTINGS
@given(records=st.lists(st.tuples(ARRAY, ARRAY), min_size=1, max_size=15))
def test_flatten_rows_are_the_product_of_array_lengths(spark, records):
    rows = [(i, xs, [(y, str(y)) for y in ys] if ys is not None else None) for i, (xs, ys) in enumerate(records)]
    df = spark.createDataFrame(rows, "id int, xs array<int>, ys array<struct<n:int, s:string>>")
    flat = flatten(df)
    assert flat.columns == ["id", "xs", "ys_n", "ys_s"]
    counts = {r["id"]: r["count"] for r in flat.groupBy("id").count().collect()}
    for i, (xs, ys) in enumerate(records):
        assert counts[i] == max(1, len(xs or [])) * max(1, len(ys or []))
