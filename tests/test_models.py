import os

import pytest
from pyspark.sql import functions as F

from pricecast.operators import model as ml
from pricecast.plans import census, forms, listings, models


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_listing_training_quality_and_metrics(spark, tables):
    report = listings.train_listing_model(spark, tables).first()
    assert report.n_train + report.n_test <= report.n_rows
    assert report.features == [
        "square_footage",
        "num_bedrooms",
        "num_bathrooms",
        "year_built",
        "lot_size",
        "garage_size",
        "neighborhood_quality",
    ]
    errors = listings.holdout_error_records(spark, tables)
    assert errors.count() == report.n_test
    e = F.col("predicted_price") - F.col("actual_price")
    again = errors.agg(F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae")).first()
    assert again.rmse == pytest.approx(report.rmse) and again.mae == pytest.approx(report.mae)
    normal = errors.filter(F.col("actual_price").between(50_000, 2_000_000))
    median = normal.select(F.percentile(F.abs("error"), 0.5)).first()[0]
    assert median < 60_000
    sse = normal.agg(F.sum(F.col("error") ** 2)).first()[0]
    sst = normal.agg(F.var_pop("actual_price") * F.count(F.lit(1))).first()[0]
    assert 1 - sse / sst >= 0.9


def test_model_round_trip_is_identical(spark, tables):
    rows = listings.model_round_trip(spark, tables)
    assert rows.count() > 0
    assert rows.filter(F.col("prediction_before") != F.col("prediction_after")).count() == 0


def test_load_model_takes_first_existing(spark, tables, scratch):
    model = models.listing_model(spark, tables)
    saved = ml.save_model(model, os.path.join(scratch, "m"))
    loaded = ml.load_model(spark, os.path.join(scratch, "missing"), saved)
    assert ml.model_features(loaded) == ml.model_features(model)
    with pytest.raises(FileNotFoundError):
        ml.load_model(spark, os.path.join(scratch, "nothing"))


def test_assemble_error_mode_fails_on_missing_feature(spark, tables):
    with pytest.raises(Exception):
        listings.assemble_features(spark, tables, on_invalid="error").collect()


def test_census_training_quality(spark, tables):
    report = census.train_census_model(spark, tables).first()
    assert report.n_fit + report.n_eval == report.n_rows
    assert report.r2 >= 0.65


def test_quotes_agree_with_scores(spark, tables):
    scored = forms.score_form_requests(spark, tables)
    quotes = forms.quote_responses(spark, tables)
    assert quotes.count() == spark.read.parquet(f"{tables}/form_requests.parquet").count()
    ok = quotes.filter("success")
    assert ok.count() == scored.count()
    assert quotes.filter(~F.col("success") & F.col("error").isNull()).count() == 0
    sample = ok.filter(F.col("predicted_price").isNotNull()).first()
    assert sample.formatted_price.startswith("$") and sample.formatted_price.count(".") == 1


def test_batch_scores_depend_only_on_values(spark, tables):
    scored = listings.batch_score_listings(spark, tables)
    listings_df = spark.read.parquet(f"{tables}/listings.parquet")
    joined = scored.join(listings_df.select("listing_id", "listed_at", *models.listing_features(listings_df)).dropDuplicates(["listing_id", "listed_at"]), ["listing_id", "listed_at"])
    per_values = joined.groupBy(*models.listing_features(listings_df)).agg(F.countDistinct("prediction").alias("k"))
    assert per_values.filter("k > 1").count() == 0


def test_census_metrics_by_district_match_recomputation(spark, tables):
    per_district = census.holdout_metrics_by_district(spark, tables)
    _, _, eval_rows = models.census_sets(spark.read.parquet(f"{tables}/census_blocks.parquet"))
    scored = ml.score(models.census_model(spark, tables), eval_rows, keep=["district", "target"])
    assert per_district.agg(F.sum("n")).first()[0] == eval_rows.count()
    e = F.col("prediction") - F.col("target")
    want = {r.district: r for r in scored.groupBy("district").agg(F.avg(F.abs(e)).alias("mae")).collect()}
    for r in per_district.collect():
        assert r.mae == pytest.approx(want[r.district].mae)


def test_listing_quality_holds_on_a_larger_table(spark, data_root):
    # Some prices there are a hundred times too high and stay in the training rows.
    errors = listings.holdout_error_records(spark, os.path.join(data_root, "sf0.1"))
    normal = errors.filter(F.col("actual_price").between(50_000, 2_000_000))
    found = normal.agg(F.sum(F.col("error") ** 2).alias("sse"), (F.var_pop("actual_price") * F.count("*")).alias("sst")).first()
    assert 1 - found.sse / found.sst >= 0.9


def test_parts_of_a_large_training_table_hold_many_rows(spark):
    assert ml.deal_out(spark.range(1_000_000)).rdd.getNumPartitions() == 8
    assert ml.deal_out(spark.range(2_500_000)).rdd.getNumPartitions() == 10
