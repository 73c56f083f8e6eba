"""Price ranges and retraining against recomputations from the saved models."""

import pytest
from pyspark.sql import functions as F

from pricecast.functions.hashing import split_bucket
from pricecast.operators import model as ml
from pricecast.operators.metrics import regression_metrics
from pricecast.operators.ranges import load_range, measure_range, with_range
from pricecast.operators.registry import ModelRegistry
from pricecast.plans import quotes, retraining, streams
from pricecast.plans.catalog import CENSUS_FEATURES
from pricecast.plans.models import listing_model, listing_model_path, listing_sets
from pricecast.sources.tables import read_table


def test_margin_is_the_ninth_of_nine_errors_and_null_below(spark):
    rows = spark.createDataFrame([(float(e), 0.0) for e in (3, -9, 1, 2, 8, 4, 7, 5, 6)], "price double, prediction double")
    found = measure_range(rows, rows.filter("price < 5"), "price")
    assert (found.margin, found.n_set, found.n_checked, found.covered) == (9.0, 9, 5, 1.0)
    few = measure_range(rows.filter("price <> 3"), rows.filter("false"), "price")
    assert (few.margin, few.covered) == (None, None)
    assert with_range(rows, few.margin).filter("low IS NULL AND high IS NULL").count() == 9


def test_quoted_ranges(spark, sf001):
    found = quotes.quote_price_ranges(spark, sf001)
    scored = streams.score_listing_stream(spark, sf001).select("partition", "offset", "prediction")
    both = found.join(scored, ["partition", "offset"], "full").cache()
    assert both.count() == scored.count() == found.count()
    assert both.filter(F.abs(F.col("prediction") - F.col("predicted_price")) < 1e-6).count() == both.count()

    _, test_rows, _ = listing_sets(read_table(spark, sf001, "listings"))
    kept = test_rows.filter(split_bucket("listing_id") < 90)
    scored = ml.score(listing_model(spark, sf001), kept).toPandas()
    errors = sorted((scored["house_price"] - scored["prediction"]).abs())
    margin = errors[-(-9 * (len(errors) + 1) // 10) - 1]
    widths = both.select(F.min(F.col("high") - F.col("predicted_price")), F.max(F.col("predicted_price") - F.col("low")))
    assert tuple(widths.first()) == pytest.approx((margin, margin))
    assert load_range(spark, listing_model_path(spark, sf001)).margin == pytest.approx(margin)


def test_retrained_census_model(spark, sf001, scratch):
    rows = {r.model: r for r in retraining.retrain_census_model(spark, sf001, scratch).collect()}
    current, challenger = rows["current"], rows["challenger"]
    feedback = retraining.labelled_feedback(read_table(spark, sf001, "census_requests"))
    judged = feedback.filter(F.col("timestamp") >= retraining.LEARN_UNTIL)
    assert current.n_judged == challenger.n_judged == judged.count() > 0
    assert challenger.n_fit - current.n_fit == feedback.count() - judged.count() > 0
    assert challenger.is_kept == (challenger.rmse < current.rmse) != current.is_kept
    # Jobs that follow the registry load the kept model next.
    newest = regression_metrics(ml.score(ModelRegistry(scratch).newest(spark), judged), "target").first()
    assert newest["rmse"] == pytest.approx(min(current.rmse, challenger.rmse))


def test_the_current_model_stays_when_nothing_can_be_judged(spark, sf0001):
    late = retraining.LEARN_UNTIL.replace(year=2030)
    rows = {r.model: r for r in retraining.retrain_census_model(spark, sf0001, until=late).collect()}
    assert rows["current"].is_kept and not rows["challenger"].is_kept
    assert rows["challenger"].n_judged == 0 and rows["challenger"].rmse is None


def test_messages_stored_in_one_block_are_decoded_by_several_tasks(spark):
    # Requests made up for the test, with a long note so that there is enough to deal out.
    note = F.concat(*[F.sha2(F.concat("id", F.lit(f"-{i}")), 512) for i in range(8)])
    inputs = ", ".join(f'"{name}": 1.5' for name in CENSUS_FEATURES)
    value = F.format_string(f'{{"id": %d, {inputs}, "actual_price": 2.0, "note": "%s"}}', "id", note)
    messages = spark.range(0, 12_000, 1, 1).select(
        F.lit("d-01").cast("binary").alias("key"), value.cast("binary").alias("value"), F.lit(0).alias("partition"),
        F.col("id").alias("offset"), F.lit("2026-05-01").cast("timestamp").alias("timestamp"),
    )
    tasks, decode = [], retraining.decode_requests

    def counted(*args, **options):
        found = decode(*args, **options)
        tasks.append(found.select(F.spark_partition_id().alias("task")).distinct().count())
        return found

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(retraining, "decode_requests", counted)
        assert retraining.labelled_feedback(messages).count() == 12_000
    assert tasks[0] > 1
