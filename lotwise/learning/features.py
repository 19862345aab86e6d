"""Build per-lot feature vectors of standardised readings as input to the models."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotwise.operators.readings import compute_baselines, filter_finite, z_score
from lotwise.plans.joins import lookup
from lotwise.plans.sizing import repartition_by_keys

MIN_COVERAGE = Fraction(5, 100)


@dataclass(frozen=True)
class FeatureSpace:
    """The sensors used as features, with their baselines and vector index (``place``).

    Each feature is a z-score, or 0 where the lot has no finite value. This amounts to mean imputation,
    and every feature has mean 0 across the lots.
    """

    sensors: DataFrame
    width: int
    n_lots: int
    n_values: int

    @classmethod
    def of(
        cls, lots: DataFrame, readings: DataFrame, min_coverage: Fraction = MIN_COVERAGE
    ) -> FeatureSpace:
        """Select the non-constant sensors that have a value in at least ``min_coverage`` of the lots."""
        n_lots = lots.count()
        baselines = compute_baselines(
            readings, min_values=math.ceil(n_lots * min_coverage)
        )
        n_features, n_values = baselines.agg(F.count("*"), F.sum("base_count")).first()
        indexed = baselines.withColumn(
            "place", F.row_number().over(Window.orderBy("sensor_id")) - 1
        )
        return cls(indexed, n_features, n_lots, n_values or 0)

    @property
    def total_variance(self) -> float:
        """The sum of the features' sample variances: a sensor's n squared z-scores sum to n - 1."""
        return (self.n_values - self.width) / (self.n_lots - 1)

    def _with_cells(self, lots: DataFrame, readings: DataFrame) -> DataFrame:
        """Add ``cells``, the sorted (``place``, ``z``) entries of a lot's observed features, or null if none."""
        values = filter_finite(readings).select("lot_id", "sensor_id", "value")
        observed = lookup(values, self.sensors, "sensor_id", n_rows=self.n_values)
        entries = (
            repartition_by_keys(
                observed.select("lot_id", "place", z_score().alias("z")),
                self.n_values,
                "lot_id",
            )
            .groupBy("lot_id")
            .agg(F.sort_array(F.collect_list(F.struct("place", "z"))).alias("cells"))
        )
        return lots.join(entries, "lot_id", "left")

    def sparse_vectors(self, lots: DataFrame, readings: DataFrame) -> DataFrame:
        """Add ``features`` as a sparse vector, whose storage scales with the lot's readings, not the feature count."""
        indices, values = (
            F.coalesce(F.col("cells")[field], F.array()) for field in ("place", "z")
        )
        vector_fields = {
            "type": F.lit(0),
            "size": F.lit(self.width),
            "indices": indices,
            "values": values,
        }
        vector_struct = F.struct(
            *(column.alias(name) for name, column in vector_fields.items())
        ).alias("vector")
        # from_json is the only built-in function that can construct a sparse vector.
        features = F.from_json(
            F.to_json(F.struct(vector_struct)), StructType().add("vector", VectorUDT())
        )["vector"]
        return (
            self._with_cells(lots, readings)
            .withColumn("features", features)
            .drop("cells")
        )

    def vectors(self, lots: DataFrame, readings: DataFrame) -> DataFrame:
        """Add ``features`` as a dense array to every lot, including lots without readings."""

        def zero_padding(entry_index: Column, feature_index: Column) -> Column:
            previous_index = F.coalesce(
                F.get("cells", entry_index - 1)["place"], F.lit(-1)
            )
            return F.array_repeat(F.lit(0.0), feature_index - previous_index - 1)

        padded = F.transform(
            "cells",
            lambda entry, i: F.array_append(
                zero_padding(i, entry["place"]), entry["z"]
            ),
        )
        dense = F.concat(
            F.flatten(padded), zero_padding(F.array_size("cells"), F.lit(self.width))
        )
        features = F.coalesce(dense, F.array_repeat(F.lit(0.0), self.width))
        return (
            self._with_cells(lots, readings)
            .withColumn("features", features)
            .drop("cells")
        )


def squared_norm(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)
