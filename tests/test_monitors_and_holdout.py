"""Streaming monitors and hold-out metrics against a recomputation from whole tables."""

import pytest

from pricecast.operators import model as ml
from pricecast.plans import listings, predictions, streams
from pricecast.plans.models import listing_model, listing_sets
from pricecast.sources.messages import ARRIVAL_ORDER, read_messages


def _rows(table, order):
    return [tuple(r) for r in table.orderBy(order).collect()]


def test_feed_monitor_equals_the_newest_predictions(spark, sf0001):
    assert _rows(streams.monitor_price_feed_stream(spark, sf0001), "rank") == _rows(
        predictions.latest_predictions(spark, sf0001), "rank"
    )


def _newest(job, spark, tables, name, condition="true"):
    """All scored records of a request table, newest first, by plain sorting."""
    scored = job.output_rows(job.decode(read_messages(spark, f"{tables}/{name}.parquet"))).filter(condition)
    return scored.toPandas().sort_values(list(ARRIVAL_ORDER), ascending=False)


def test_price_monitor_over_scored_requests(spark, sf0001, scratch):
    scored = _newest(streams.listing_scoring_job(spark, sf0001, scratch), spark, sf0001, "listing_requests")
    last = scored["prediction"].head(100)
    found = streams.listing_stream_monitor(spark, sf0001).first()
    assert found["total"] == len(scored)
    assert (found["avg_price"], found["max_price"], found["min_price"]) == pytest.approx((last.mean(), last.max(), last.min()))


def test_error_monitor_over_scored_requests(spark, sf0001, scratch):
    job = streams.census_scoring_job(spark, sf0001, scratch)
    scored = _newest(job, spark, sf0001, "census_requests", "id IS NOT NULL AND actual_price IS NOT NULL")
    errors = 100 * (scored["predicted_price"] - scored["actual_price"]).head(100)
    found = streams.labelled_stream_error_monitor(spark, sf0001).first()
    assert found["samples"] == len(errors)
    assert found["mae"] == pytest.approx(errors.abs().mean()) and found["rmse"] == pytest.approx((errors**2).mean() ** 0.5)


def test_holdout_metrics_of_every_market(spark, sf0001):
    _, test_rows, _ = listing_sets(spark.read.parquet(f"{sf0001}/listings.parquet"))
    scored = ml.score(listing_model(spark, sf0001), test_rows, keep=["market", "house_price"]).toPandas()
    found = {r["market"]: r for r in listings.holdout_metrics_by_market(spark, sf0001).collect()}
    assert set(found) == set(scored["market"])
    for market, own in scored.groupby("market"):
        errors = own["prediction"] - own["house_price"]
        assert found[market]["mae"] == pytest.approx(errors.abs().mean())
        assert found[market]["rmse"] == pytest.approx((errors**2).mean() ** 0.5)
        spread = ((own["house_price"] - own["house_price"].mean()) ** 2).sum()
        if spread:
            assert found[market]["r2"] == pytest.approx(1 - (errors**2).sum() / spread)
