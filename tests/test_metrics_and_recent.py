import pytest
from pyspark.sql import functions as F

from pricecast.functions import formatting
from pricecast.operators.metrics import prediction_errors, regression_metrics
from pricecast.operators.recent import error_summary, price_summary


def test_regression_metrics_small_case(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "y double, p double")
    r = regression_metrics(df, "y", "p").first()
    assert (r.n, round(r.rmse, 4), round(r.mae, 4), round(r.r2, 4)) == (3, 1.1547, 0.6667, -1.0)
    flat = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "y double, p double")
    assert regression_metrics(flat, "y", "p").first().r2 is None
    empty = spark.createDataFrame([], "y double, p double")
    r = regression_metrics(empty, "y", "p").first()
    assert (r.n, r.rmse, r.mae, r.r2) == (0, None, None, None)


def test_prediction_errors_guard_zero(spark):
    df = spark.createDataFrame([(4.526, 4.4523), (0.0, 1.0), (None, 1.0)], "actual_price double, predicted_price double")
    rows = prediction_errors(df).collect()
    assert rows[0].error == pytest.approx(-0.0737)
    assert round(rows[0].error_percentage, 2) == -1.63
    assert rows[1].error_percentage is None and rows[2].error is None


def test_price_summary_last_hundred(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 151)], "o int, price double")
    r = price_summary(df, ["o"], n=100).first()
    assert (r.total, r.avg_price, r.max_price, r.min_price) == (150, 100.5, 150.0, 51.0)
    empty = spark.createDataFrame([], "o int, price double")
    r = price_summary(empty, ["o"]).collect()
    assert [tuple(x) for x in r] == [(0, 0.0, 0.0, 0.0)]


def test_error_summary_missing_error_counts_as_zero(spark):
    df = spark.createDataFrame([(1, 0.03), (2, -0.04), (3, None)], "o int, error double")
    scaled = df.withColumn("scaled_error", F.coalesce(F.abs("error") * 100, F.lit(0.0)))
    r = error_summary(scaled, ["o"]).first()
    assert (round(r.mae, 4), round(r.rmse, 4), r.samples) == (2.3333, 2.8868, 3)
    assert error_summary(scaled.limit(0), ["o"]).count() == 0


def test_report_formatting(spark):
    df = spark.createDataFrame(
        [(2.5, 1_234_567.4, -1234.6, 13 * 3600_000 + 4 * 60_000 + 5_000, 2.3456e5)],
        "a double, b double, c double, ms bigint, usd double",
    )
    r = df.select(
        formatting.dollars(F.col("a")).alias("a"),
        formatting.dollars(F.col("b")).alias("b"),
        formatting.dollars(F.col("c")).alias("c"),
        formatting.time_of_day(F.col("ms")).alias("t"),
        formatting.time_of_day(F.lit(0)).alias("z"),
        formatting.time_of_day(F.lit(None).cast("bigint")).alias("n"),
        formatting.dollars_cents(F.col("usd")).alias("q"),
        formatting.dollars(F.lit(-2.5)).alias("h"),
    ).first()
    assert (r.a, r.b, r.c, r.t, r.z, r.n, r.q, r.h) == (
        "$3",
        "$1,234,567",
        "$-1,235",
        "1:04:05 PM",
        "N/A",
        "N/A",
        "$234,560.00",
        "$-2",
    )
