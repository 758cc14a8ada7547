"""Text fitting, recoding, typing and per-row rules on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from blotter.catalog import EXTRACT
from blotter.functions.text import fit_char, fit_varchar, fits_length, parse_integer, recode
from blotter.operators.cleaning import fill_defaults, repair_headers
from blotter.operators.rules import label_rows


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_fit_char(spark):
    assert _one(spark, ["25", "25 ", "25  ", "1234", None, ""], lambda c: fit_char(c, 3)) == \
        ["25 ", "25 ", "25 ", None, None, "   "]


def test_fit_varchar(spark):
    assert _one(spark, ["ab", "abc  ", "abcd"], lambda c: fit_varchar(c, 3)) == ["ab", "abc", None]


def test_fits_length_counts_characters(spark):
    assert _one(spark, ["ÑÉÖ", "ÑÉÖÜ", None], lambda c: fits_length(c, 3)) == [True, False, True]


@pytest.mark.parametrize("text,value", [(" 7", 7), ("05", 5), ("-3", -3), ("XX", None),
                                        ("4O", None), ("40000", None), ("25.0", None), (None, None)])
def test_parse_smallint(spark, text, value):
    assert _one(spark, [text], lambda c: parse_integer(c, "smallint")) == [value]


def test_recode_matches_whole_values_only(spark):
    got = _one(spark, ["BB", "NB", "NN", "NS", " NS", "ns", "05", None],
               lambda c: recode(c, ("BB", "NB", "NN", "NS"), "0"))
    assert got == ["0", "0", "0", "0", " NS", "ns", "05", None]


def test_repair_headers_renames_by_rules(spark):
    df = spark.createDataFrame([(1, 2)], "age_code_range_high int, male_officer int")
    assert repair_headers(df, EXTRACT["victim"].header_rules).columns == ["age_range_high_num", "male_officer"]
    raw = spark.createDataFrame([(1, 2)], "`male_officer+male_civilian` int, bias_category int")
    assert repair_headers(raw, EXTRACT["agencies"].header_rules).columns == ["male_total", "bias_category"]


def test_missing_month_columns_take_null_defaults(spark):
    months = spark.createDataFrame([(1, 2, 3, "Y")], "month_id bigint, agency_id bigint, did bigint, data_home string")
    filled = fill_defaults(months, EXTRACT["report_month"])
    row = filled.first()
    assert row.update_flag is None and row.orig_format is None


def test_row_rules_first_failure_wins(spark):
    victim = spark.createDataFrame([
        (1, 10, 7, "NS", "M"),      # good: code recoded to 0
        (2, 10, 7, "XX", "M"),      # bad_type
        (3, None, 7, "XX", "MM"),   # not_null wins over too_long and bad_type
        (4, 10, 7, "30", "MM"),     # too_long
        (5, 10, 7, "40000", "F"),   # bad_type: out of smallint range
    ], "victim_id bigint, incident_id bigint, victim_type_id bigint, age_num string, sex_code string")
    got = {r.victim_id: r.outcome for r in label_rows(victim, EXTRACT["victim"]).collect()}
    assert got == {1: "good", 2: "bad_type", 3: "not_null", 4: "too_long", 5: "bad_type"}
