"""Standardisation of numeric columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_samp, when

from tidemill.operators.frames import create_small_df

SCALER_SCHEMA = "feature string, mean double, deviation double"


@dataclass(frozen=True)
class FeatureScaler:
    """Standardises feature columns using their mean and sample standard deviation."""

    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> FeatureScaler:
        """Fit all columns in one pass. The deviation is 0 with fewer than two distinct values."""
        # Rounding errors from merging partial aggregates can give a constant column a tiny stddev.
        stddev_exprs = (
            when(F.min(name) < F.max(name), stddev_samp(name)) for name in columns
        )
        means, stddevs = df.agg(array(*map(avg, columns)), array(*stddev_exprs)).first()
        return cls(
            {name: mean or 0.0 for name, mean in zip(columns, means)},
            {name: stddev or 0.0 for name, stddev in zip(columns, stddevs)},
        )

    @classmethod
    def from_frame(cls, stats_df: DataFrame) -> FeatureScaler:
        """Load a scaler from the output of `to_frame`, which has one row per feature."""
        rows = stats_df.collect()
        return cls(
            {r.feature: r.mean for r in rows}, {r.feature: r.deviation for r in rows}
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = (
            (name, mean, self.deviations[name]) for name, mean in self.means.items()
        )
        return create_small_df(spark, rows, SCALER_SCHEMA)

    def centered(self, name: str) -> Column:
        return col(name) - self.means[name]

    def standardised(self, name: str) -> Column:
        """Return the column's z-score, or 0 if the column is constant."""
        stddev = self.deviations[name]
        return self.centered(name) / stddev if stddev else lit(0.0)
