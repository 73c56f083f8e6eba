"""Jobs over submitted prediction forms: parsing, validation, scoring and responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.functions.formatting import dollars_cents
from pricecast.functions.once import with_column_once
from pricecast.operators import model as ml
from pricecast.operators.prepare import input_reasons, parse_inputs, validate_features
from pricecast.plans.catalog import CENSUS_FEATURES, CENSUS_NON_NEGATIVE
from pricecast.plans.models import census_model
from pricecast.sources.tables import read_table

#: Model units are $100,000.
TO_DOLLARS = 100_000.0


def _checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    forms = read_table(spark, tables_dir, "form_requests")
    with_reasons = with_column_once(forms, "reasons", input_reasons(CENSUS_FEATURES, CENSUS_NON_NEGATIVE))
    return parse_inputs(
        with_reasons, CENSUS_FEATURES, keep=["request_id", "submitted_at", "channel", "reasons"]
    )


def conform_form_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight text inputs of every request as doubles (null when not a number)."""
    forms = read_table(spark, tables_dir, "form_requests")
    return parse_inputs(forms, CENSUS_FEATURES, keep=["request_id"])


def _validated(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    forms = read_table(spark, tables_dir, "form_requests")
    return validate_features(
        forms, CENSUS_FEATURES, CENSUS_NON_NEGATIVE, keep=["request_id", "submitted_at", "channel"]
    )


def validate_form_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose inputs are all numbers, the first six not negative."""
    return _validated(spark, tables_dir)[0]


def rejected_form_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that fail validation, with one reason per failing input."""
    return _validated(spark, tables_dir)[1].select("request_id", "submitted_at", "reasons")


def score_form_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every accepted request with the saved census model."""
    accepted = validate_form_requests(spark, tables_dir)
    scored = ml.score(census_model(spark, tables_dir), accepted, keep=["request_id", "submitted_at"])
    return scored.withColumnRenamed("prediction", "predicted_price")


def quote_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The response for every request: a price quote, or the rejection reasons."""
    checked = _checked(spark, tables_dir)
    model = census_model(spark, tables_dir)
    accepted = ml.score(
        model, checked.filter(F.size("reasons") == 0), keep=["request_id"]
    ).select(
        "request_id",
        F.lit(True).alias("success"),
        F.col("prediction").alias("predicted_price"),
        (F.col("prediction") * TO_DOLLARS).alias("predicted_price_usd"),
        dollars_cents(F.col("prediction") * TO_DOLLARS).alias("formatted_price"),
        F.lit(None).cast("string").alias("error"),
    )
    rejected = checked.filter(F.size("reasons") > 0).select(
        "request_id",
        F.lit(False).alias("success"),
        F.lit(None).cast("double").alias("predicted_price"),
        F.lit(None).cast("double").alias("predicted_price_usd"),
        F.lit(None).cast("string").alias("formatted_price"),
        F.array_join("reasons", "; ").alias("error"),
    )
    return accepted.unionByName(rejected)


# What the jobs above return, stated in SQL for DuckDB over the same tables.
_PATTERN = r"^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^[ \\t]+|[ \\t]+$', '', 'g')"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({_trim(c)}, '{_PATTERN}') THEN CAST({_trim(c)} AS DOUBLE) END"


def _reason(i: int, c: str) -> str:
    neg = f" WHEN {_num(c)} < 0 THEN 'negative:{c}'" if i < 6 else ""
    return (
        f"CASE WHEN {c} IS NULL OR {_trim(c)} = '' THEN 'missing:{c}' "
        f"WHEN NOT regexp_full_match({_trim(c)}, '{_PATTERN}') THEN 'not_numeric:{c}'{neg} END"
    )


_FEATURES = ["med_inc", "house_age", "ave_rooms", "ave_bedrms", "population", "ave_occup",
             "latitude", "longitude"]
_CHECKED = (
    "WITH c AS (SELECT request_id, submitted_at, channel, list_filter(["
    + ", ".join(_reason(i, c) for i, c in enumerate(_FEATURES))
    + "], lambda x: x IS NOT NULL) AS reasons, "
    + ", ".join(f"{_num(c)} AS {c}" for c in _FEATURES)
    + " FROM form_requests)\n"
)

CONFORM_FORM_FEATURES_SQL = (
    "SELECT request_id, " + ", ".join(f"{_num(c)} AS {c}" for c in _FEATURES) + " FROM form_requests"
)
VALIDATE_FORM_REQUESTS_SQL = _CHECKED + (
    "SELECT request_id, submitted_at, channel, " + ", ".join(_FEATURES) + " FROM c WHERE len(reasons) = 0"
)
REJECTED_FORM_REQUESTS_SQL = _CHECKED + (
    "SELECT request_id, submitted_at, reasons FROM c WHERE len(reasons) > 0"
)
