"""Column expressions on hand-picked odd text."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from canopy.functions import columns as C


def _one(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_is_number_accepts_decimals_spaces_and_specials(spark):
    ok = ["12.5", " 3 ", "-4", "+.5", "1e3", "1E-3", "NaN", "inf", "-Infinity", "0", "0.000"]
    assert _one(spark, C.is_number, ok) == [True] * len(ok)


def test_is_number_refuses_ranges_units_overflow_and_commas(spark):
    bad = ["3-5", "~4", "1e400", "1e-400", "1,5", "n/a", "1d", "1f", "", "1_0", "abc"]
    assert _one(spark, C.is_number, bad) == [False] * len(bad)


def test_to_number_values(spark):
    got = _one(spark, C.to_number, [" 3 ", "12.5", "1e400", None, "-inf"])
    assert got[0] == 3.0 and got[1] == 12.5 and got[2] is None and got[3] is None
    assert math.isinf(got[4]) and got[4] < 0


def test_to_date_two_layouts_and_refusals(spark):
    got = _one(spark, C.to_date, ["2024-03-04", "3/4/2024", "2024", "unknown", "2024-02-30", None])
    assert [str(d) if d else None for d in got] == ["2024-03-04", "2024-03-04", None, None, None, None]


def test_split_synonyms_keeps_order_repeats_and_empty_items(spark):
    got = _one(spark, C.split_synonyms, ["crimson, scarlet", " a,, b ,a", "", None])
    assert got == [["crimson", "scarlet"], ["a", "", "b", "a"], [], None]


def test_value_tokens_untrimmed_and_empty(spark):
    got = _one(spark, C.value_tokens, ["red,white", "red, white", "red,", "", None, "x"])
    assert got == [["red", "white"], ["red", " white"], ["red", ""], [], None, ["x"]]


def test_join_synonyms_round_trip(spark):
    df = spark.createDataFrame([("a, b",)], "x string")
    assert df.select(C.join_synonyms(C.split_synonyms("x"))).first()[0] == "a, b"


def test_url_origin_keeps_case_and_port(spark):
    got = _one(
        spark,
        C.url_origin,
        ["https://a.example/x?q=1", "http://A.example:8080/p", "https://b.example", "ftp://c.example/x", "httpS://x"],
    )
    assert got == ["https://a.example", "http://A.example:8080", "https://b.example", None, None]


def test_url_form_ignores_scheme_case_www_and_trailing_slash(spark):
    got = _one(spark, C.url_form, ["https://www.A.example/", "http://a.example", "HTTPS://WWW.A.EXAMPLE"])
    assert got == ["a.example", "a.example", "a.example"]


def test_mint_id_is_stable_and_separates_null_from_empty(spark):
    df = spark.createDataFrame([("a", None), ("a", ""), ("a", None)], "x string, y string")
    ids = [r[0] for r in df.select(C.mint_id("t", "x", "y")).collect()]
    assert ids[0] == ids[2] and ids[0] != ids[1]
    assert len(ids[0]) == 36 and ids[0][14] == "4"


def test_zone_sort_key_orders_number_then_letter(spark):
    df = spark.createDataFrame([(z,) for z in ["10a", "3b", "9a", "3a", "11b"]], "z string")
    got = [r[0] for r in df.orderBy(C.zone_sort_key("z")).collect()]
    assert got == ["3a", "3b", "9a", "10a", "11b"]
