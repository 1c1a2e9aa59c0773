"""Parsing of labelled points in the format ``label,x1 x2 ... xn``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, get, isnull, size, split, when

from tidemill.functions.evaluation import evaluate_once
from tidemill.functions.text import number, numbers, words

OK = "ok"
UNLABELED = "unlabeled"


def parse_points(
    lines: DataFrame, num_features: int, legacy_last_zero: bool = False
) -> DataFrame:
    """Parse lines into ``label``, ``features`` and ``status`` columns.

    The status is the first that applies of ``no_comma``, ``wrong_length``, ``bad_feature``,
    ``unlabeled`` (valid features only) and ``ok`` (valid features and label).
    ``legacy_last_zero`` sets the last feature to 0, for compatibility with models trained using
    legacy readers that never populated it.
    """
    if num_features < 1:
        raise ValueError("points need at least one dimension")
    feature_text = get("sections", 1)
    status = (
        when(feature_text.isNull(), "no_comma")
        .when(~size(words(feature_text)).eqNullSafe(num_features), "wrong_length")
        .when(isnull("features"), "bad_feature")
        .when(isnull("label"), UNLABELED)
        .otherwise(OK)
    )
    features = col("features")
    if legacy_last_zero:
        features = array_append(F.slice(features, 1, num_features - 1), 0.0)
    return (
        lines.withColumn("sections", split("line", ",", 3))
        .withColumns(
            {"label": number(get("sections", 0)), "features": numbers(feature_text)}
        )
        .withColumn("status", evaluate_once(status))
        .withColumns(
            {
                "label": when(col("status") == OK, col("label")),
                "features": when(col("status").isin(OK, UNLABELED), features),
            }
        )
        .drop("sections")
    )


def points(lines: DataFrame, num_features: int) -> DataFrame:
    """Parse lines and keep those with a valid label and valid features."""
    return parse_points(lines, num_features).filter(col("status") == OK)


def vectors(lines: DataFrame, num_features: int) -> DataFrame:
    """Parse lines and keep those with valid features, labelled or not."""
    return parse_points(lines, num_features).filter(col("status").isin(OK, UNLABELED))
