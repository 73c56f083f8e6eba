import pytest
from pyspark.sql import functions as F

from pricecast.functions.numbers import parse_number
from pricecast.operators.prepare import (
    NameCollision,
    conform_features,
    input_reasons,
    normalize_columns,
    normalize_name,
    normalize_name_column,
    numeric_features,
    resolve_label,
)


def test_normalize_name_cases():
    assert [normalize_name(n) for n in [" Lot Size ", "a.b-c", "2.5", "-1", "MedInc"]] == [
        "Lot_Size",
        "a_b_c",
        "f_2_5",
        "_1",
        "MedInc",
    ]


def test_names_as_data_follow_the_same_rule(spark):
    names = [" Lot Size ", "\xa0a", "٣x", "3x\n", "a.b-c", ""]
    table = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r.n for r in table.select(normalize_name_column(F.col("n")).alias("n")).collect()] == [normalize_name(n) for n in names]


def test_conform_features(spark):
    table = spark.createDataFrame([(1, 2.5, "x")], "a int, B double, c string")
    row = conform_features(table, ["a", "b"], rename={"b": "B"}, keep=["c"]).first()
    assert row.asDict() == {"c": "x", "a": 1.0, "b": 2.5}
    for features in (["missing"], ["c"]):
        with pytest.raises(ValueError):
            conform_features(table, features)


def test_normalize_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`a.b` int, `a-b` int")
    with pytest.raises(NameCollision):
        normalize_columns(df)
    assert normalize_columns(spark.createDataFrame([(1,)], "` x y ` int")).columns == ["x_y"]


def test_resolve_label_and_numeric_features(spark):
    kept = spark.createDataFrame([(1.0, 2)], "price double, x int")
    assert resolve_label(kept).columns == ["price", "x"]
    renamed = spark.createDataFrame([(1, 2.0)], "x int, House_Price double")
    assert resolve_label(renamed).columns == ["x", "price"]
    mixed = spark.createDataFrame([(1, "s", 2.0, True, 3.0)], "a int, s string, b double, ok boolean, price double")
    assert numeric_features(mixed, "price") == ["a", "b"]
    assert numeric_features(mixed, "price", exclude=["a"]) == ["b"]


def test_strict_number_parsing(spark):
    # Texts made up for the test, typed the ways forms arrive.
    texts = [" 1e3 ", "-0", ".5", "2.", "+2.5", "NaN", "Infinity", "1,5", "abc", "１２", "٣", "", None, "\t7\t", "12\n", "1E-2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_number(F.col("t")).alias("v")).collect()]
    assert got == [1000.0, 0.0, 0.5, None, None, None, None, None, None, None, None, None, None, 7.0, None, 0.01]


def test_input_reasons(spark):
    df = spark.createDataFrame([("-1", None, "abc", "-118.24")], "a string, b string, c string, d string")
    row = df.select(input_reasons(["a", "b", "c", "d"], ["a", "b", "c"]).alias("r")).first()
    assert row.r == ["negative:a", "missing:b", "not_numeric:c"]
    ok = spark.createDataFrame([("0", "-0", "1", "-5")], "a string, b string, c string, d string")
    assert ok.select(input_reasons(["a", "b", "c", "d"], ["a", "b", "c"]).alias("r")).first().r == []
