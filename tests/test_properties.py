"""Property tests: Spark expressions against plain-Python statements of the
same rules, and CSV round trips of arbitrary text. Each example is a whole
batch of values, so one Spark job checks many cases."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions.text import fit_char, fit_varchar, parse_integer
from blotter.sources import csv as C

# Any text except two control characters: the one the CSV reader reserves as
# its never-used null marker, and NUL, which Spark's CSV parser uses as its
# own "no character" marker and drops from quoted fields.
TEXT = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",),
                                      exclude_characters="\x00\x01"), max_size=8)
BLANKY = st.text(alphabet=" 0123456789-+xXÑ\t", max_size=7)
SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _char(v, n):
    if v is None or len(v.rstrip(" ")) > n:
        return None
    return v.ljust(n) if len(v) <= n else v.rstrip(" ").ljust(n)


def _varchar(v, n):
    if v is None:
        return None
    if len(v) <= n:
        return v
    return v[:n] if len(v.rstrip(" ")) <= n else None


def _smallint(v):
    if v is None:
        return None
    t = v.strip(" ")
    if not re.fullmatch(r"-?[0-9]+", t):
        return None
    x = int(t)
    return x if -32768 <= x <= 32767 else None


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


@SETTINGS
@given(st.lists(st.one_of(st.none(), BLANKY), min_size=1, max_size=40))
def test_fit_char_and_varchar_follow_the_rules(spark, values):
    assert _apply(spark, values, lambda c: fit_char(c, 3)) == [_char(v, 3) for v in values]
    assert _apply(spark, values, lambda c: fit_varchar(c, 3)) == [_varchar(v, 3) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), BLANKY, st.integers(-40000, 40000).map(str)), min_size=1, max_size=40))
def test_parse_integer_follows_the_rule(spark, values):
    assert _apply(spark, values, lambda c: parse_integer(c, "smallint")) == [_smallint(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), TEXT), st.one_of(st.none(), TEXT)), min_size=1, max_size=30))
def test_csv_round_trip_keeps_every_value(spark, tmp_path_factory, rows):
    folder = str(tmp_path_factory.mktemp("csv") / "t")
    df = spark.createDataFrame([(str(i), a, b) for i, (a, b) in enumerate(rows)], "id string, a string, b string")
    C.csv_sink(df, folder)
    back = C.csv_scan(spark, [p for p in C.list_files(spark, folder) if p.endswith(".csv")])
    got = sorted(tuple(r) for r in back.collect())
    assert got == sorted(tuple(r) for r in df.collect())
