"""Column functions: URL parts and cleaning rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recolens.functions import blank_group_to_null, fill_missing, map_labels, sentinel_to_null, url_host, url_param

H = "https://www.video.example"
URL_CASES = [
    (H + "/watch?t=1&v=a#x", "www.video.example", "a"),
    (H + "/watch?v=a&v=b", "www.video.example", "a"),
    (H + "/watch?vv=z&v=a", "www.video.example", "a"),
    (H + "/other?v=a", "www.video.example", "a"),
    ("https://www.video.example:443/watch?v=a", "www.video.example", "a"),
    (H + "/watch?v=a%2Db", "www.video.example", "a-b"),
    (H + "/watch?v=", "www.video.example", ""),
    (H + "/watch?v", "www.video.example", None),
    (H + "/watch?V=a", "www.video.example", None),
    (H + "/watch#v=a", "www.video.example", None),
    ("https://WWW.VIDEO.EXAMPLE/watch?v=a", "WWW.VIDEO.EXAMPLE", "a"),
    ("www.video.example/watch?v=a", None, "a"),
    (H + "/watch?v=a%zz", None, None),
    (H + "/watch?v=a b", None, None),
    ("not a url", None, None),
    (" " + H + "/watch?v=a", None, None),
    ("https://", None, None),
    ("", None, None),
    (None, None, None),
    ("https://user@www.video.example/watch?v=a", "www.video.example", "a"),
]


def test_url_parts(spark):
    df = spark.createDataFrame([(u,) for u, _, _ in URL_CASES], "u string")
    got = df.select("u", url_host("u").alias("h"), url_param("u", "v").alias("p")).collect()
    assert [(r.u, r.h, r.p) for r in got] == URL_CASES


def test_url_param_rejects_pattern_names():
    with pytest.raises(ValueError):
        url_param("u", "v|x")


def test_url_param_other_name(spark):
    df = spark.createDataFrame([(H + "/watch?list=L1&v=a",)], "u string")
    assert df.select(url_param("u", "list")).first()[0] == "L1"


def test_sentinel_and_labels(spark):
    df = spark.createDataFrame([("Null Value",), ("News",), (None,)], "t string")
    out = df.select(
        sentinel_to_null("t", "Null Value").alias("a"),
        map_labels("t", {"News": "N"}, "other").alias("b"),
    ).collect()
    assert [(r.a, r.b) for r in out] == [(None, "other"), ("News", "N"), (None, "other")]


def test_blank_group_to_null_needs_all_blank(spark):
    rows = [("", ""), (None, ""), ("", None), (None, None), ("", "C"), (None, "C"), ("x", "")]
    df = spark.createDataFrame(rows, "p string, c string")
    out = [(r.p, r.c) for r in blank_group_to_null(df, ["p", "c"]).collect()]
    assert out == [(None, None), (None, None), (None, None), (None, None), ("", "C"), (None, "C"), ("x", "")]


def test_fill_missing_only_nulls(spark):
    df = spark.createDataFrame([(1, None), (2, 5)], "k int, x long")
    assert [r.x for r in fill_missing(df, "x", 0).orderBy("k").collect()] == [0, 5]
    assert [r.y for r in fill_missing(df, "y", "z").collect()] == ["z", "z"]
    assert F is not None


def test_conform_schema_blank_and_types(spark):
    from pyspark.sql import types as T

    from recolens.operators.schema import conform_schema

    schema = T.StructType(
        [
            T.StructField("n", T.LongType()),
            T.StructField("d", T.DateType()),
            T.StructField("s", T.StringType()),
        ]
    )
    df = spark.createDataFrame(
        [("12", "2020-01-02", ""), ("", "", "x"), (None, None, None)], "a string, d string, s string"
    )
    out = conform_schema(df, schema, {"n": "a"})
    assert out.schema == schema
    rows = [tuple(r) for r in out.collect()]
    import datetime as dt

    assert rows == [(12, dt.date(2020, 1, 2), ""), (None, None, "x"), (None, None, None)]


def test_conform_schema_rejects_bad_numbers(spark):
    import pytest
    from pyspark.sql import types as T

    from recolens.operators.schema import conform_schema

    df = spark.createDataFrame([("12x",)], "a string")
    with pytest.raises(Exception):
        conform_schema(df, T.StructType([T.StructField("a", T.LongType())])).collect()
