import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricecast.operators import model as ml
from pricecast.operators.registry import ModelRegistry
from pricecast.plans import census, listings, models
from pricecast.plans.catalog import CENSUS_FEATURES


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_registry_numbers_versions_and_passes_over_broken_ones(spark, tables, scratch):
    runs = listings.model_registry(spark, tables, root=f"{scratch}/registry").orderBy("version").collect()
    months = spark.read.parquet(f"{tables}/listings.parquet").select(F.date_trunc("month", "listed_at")).distinct().count()
    assert [r.version for r in runs] == list(range(8, 8 + months))
    assert [r.is_newest for r in runs] == [False] * (months - 1) + [True]
    assert all(a.n_train < b.n_train for a, b in zip(runs, runs[1:]))
    registry = ModelRegistry(f"{scratch}/registry", 8)
    model = registry.newest(spark)
    assert registry.metrics(spark, runs[-1].version)["rmse"] == runs[-1].rmse
    os.makedirs(f"{registry.folder(30)}/model")
    assert registry.versions(spark)[-1] == runs[-1].version
    assert registry.publish(spark, model, {}) == 31


def test_importance_equals_a_recomputation(spark, tables):
    found = {r.feature: r for r in census.census_feature_importance(spark, tables).collect()}
    model = models.census_model(spark, tables)
    rows = models.census_sets(spark.read.parquet(f"{tables}/census_blocks.parquet"))[2].toPandas()
    rows = rows.sort_values("block_id", ignore_index=True)

    def rmse(table):
        scored = ml.score(model, spark.createDataFrame(table), keep=["target"]).toPandas()
        return float(np.sqrt(((scored.prediction - scored.target) ** 2).mean()))

    assert set(found) == set(CENSUS_FEATURES)
    for feature in ("med_inc", "latitude"):
        exchanged = rows.assign(**{feature: np.roll(rows[feature], -1)})
        assert found[feature].rmse_before == pytest.approx(rmse(rows))
        assert found[feature].rmse_after == pytest.approx(rmse(exchanged))


def test_tuning_picks_the_lowest_error(spark, tables):
    rows = census.tune_census_forest(spark, tables, depths=(2, 5), trees=(5,)).collect()
    assert {(r.max_depth, r.num_trees) for r in rows} == {(2, 5), (5, 5)}
    assert [r.rmse for r in rows if r.is_best] == [min(r.rmse for r in rows)]
