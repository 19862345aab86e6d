"""Tests for the ML models against NumPy reference implementations and on held-out lots."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lotwise import Model, read_model
from lotwise.learning import patterns
from lotwise.learning.features import FeatureSpace
from lotwise.learning.risk import REG_PARAM, RiskModel
from lotwise.operators.readings import get_readings_for_lots
from lotwise.queries import learning
from lotwise.queries.shared import VALUES_CTE
from lotwise.schema import LOTS, READINGS, SENSORS
from tests.regular import N_READINGS, generate_dense_tables
from tests.support import (
    assert_same_frames,
    query_duckdb,
    event_log,
    make_df,
    physical_plan,
    get_shuffle_records_read,
    collect_sorted_tuples,
    write_data_dir,
)

NOON = datetime(2008, 1, 1, 12)


def feature_matrix(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    """Return the standardised, zero-imputed lot-by-sensor matrix and each lot's failure label."""
    failed = (
        query_duckdb(data_dir, "SELECT lot_code, pass_fail = 1 AS y FROM lots")
        .to_pandas()
        .set_index("lot_code")
        .y
    )
    values = query_duckdb(
        data_dir, f"WITH {VALUES_CTE} SELECT lot_code, sensor_code, value FROM vals"
    ).to_pandas()
    wide = values.pivot(
        index="lot_code", columns="sensor_code", values="value"
    ).reindex(failed.index)
    wide = wide.loc[:, (wide.count() * 20 >= len(wide)) & (wide.nunique() > 1)]
    return ((wide - wide.mean()) / wide.std()).fillna(0), failed


def make_single_sensor_data(spark, values: list, labels: list[int] | None = None):
    lots = [
        (i, f"LOT{i:05d}", NOON, labels[i] if labels else -1)
        for i in range(len(values))
    ]
    readings = [(i, i, 1, value, NOON) for i, value in enumerate(values)]
    return make_df(spark, LOTS, lots), make_df(spark, READINGS, readings)


def test_risk_weights_match_newtons_method(spark, data_dir):
    features, failed = feature_matrix(data_dir)
    design = np.column_stack([np.ones(len(features)), features])
    ridge = np.diag([0] + [2 * REG_PARAM] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (probs - failed.to_numpy()) / len(design) + ridge @ weights
        )
        weights -= (
            np.linalg.solve(
                design.T * (probs * (1 - probs)) @ design / len(design) + ridge,
                gradient,
            )
            / 2
        )

    fitted = dict(
        collect_sorted_tuples(
            learning.sensor_risk_weights(spark, data_dir), "sensor_code", "weight"
        )
    )
    assert fitted == pytest.approx(dict(zip(features.columns, weights[1:])), abs=1e-3)


def test_holdout_auc_exceeds_threshold(spark, sample):
    scored = learning.fail_prediction(spark, sample).toPandas()
    assert (
        len(scored)
        == query_duckdb(sample, "FROM lots WHERE measure_time >= '2009-05-01'").num_rows
    )
    assert scored.fail_probability.between(0, 1).all()
    pass_scores, fail_scores = (
        scored.fail_probability[scored.pass_fail == label].to_numpy()
        for label in (-1, 1)
    )
    assert (np.sign(fail_scores[:, None] - pass_scores) + 1).mean() / 2 > 0.8


def test_fit_does_not_leak_data_after_cutoff(spark, awkward):
    _, lots, readings = read_model(spark, awkward)

    def overwrite_after_cutoff(df, column: str, value):
        return df.withColumn(
            column,
            F.when(F.year("measure_time") < 2009, F.col(column)).otherwise(value),
        )

    baseline = RiskModel.fit(lots, readings, before="2009-01-01")
    perturbed = RiskModel.fit(
        overwrite_after_cutoff(lots, "pass_fail", 1),
        overwrite_after_cutoff(readings, "value", 1e6),
        before="2009-01-01",
    )
    assert np.allclose(
        collect_sorted_tuples(baseline.weights),
        collect_sorted_tuples(perturbed.weights),
    )


@pytest.mark.parametrize(
    ("verdicts", "values", "share"),
    [
        ([-1, -1], [1.0, 2.0], 0.0),
        ([1, 1], [1.0, 2.0], 1.0),
        ([], [], 0.0),
        ([1, -1, -1, -1], [None] * 4, 0.25),
    ],
)
def test_model_predicts_base_rate_for_degenerate_training_data(
    spark, warehouse, verdicts, values, share
):
    saved = RiskModel.fit(*make_single_sensor_data(spark, values, verdicts)).save(
        warehouse
    )
    scored = RiskModel.load(saved).score(*make_single_sensor_data(spark, [5.0, None]))
    assert [row.fail_probability for row in scored.collect()] == pytest.approx(
        [share, share]
    )


def test_sparse_predictive_sensor_ranks_first_in_sampled_lots(spark):
    rng = np.random.default_rng(0)
    is_sampled = np.arange(8000) % 100 == 0
    failed = rng.random(8000) < 0.1
    failed[is_sampled] = np.arange(80) % 2 == 0
    lots = [
        (lot, f"LOT{lot:05d}", NOON, 1 if is_failed else -1)
        for lot, is_failed in enumerate(failed)
    ]
    readings = [
        (lot, sensor, rng.normal(0.1 * failed[lot]))
        for lot in range(8000)
        for sensor in (1, 2, 3)
    ]
    readings += [(lot, 4, rng.normal(10 * failed[lot])) for lot in range(0, 8000, 100)]
    model = Model(
        make_df(
            spark,
            SENSORS,
            [(sensor, f"S{sensor}", "name", "step") for sensor in range(1, 5)],
        ),
        make_df(spark, LOTS, lots),
        make_df(
            spark,
            READINGS,
            [
                (reading_id, *reading, NOON)
                for reading_id, reading in enumerate(readings)
            ],
        ),
    )
    explanations = RiskModel.fit(model.lots, model.readings).explain(model)
    assert (
        collect_sorted_tuples(explanations.where("sensor_code = 'S4'"), "rank_in_lot")
        == [(1,)] * 80
    )


def test_contributions_reconstruct_predicted_probability(spark, awkward):
    model = read_model(spark, awkward)
    risk_model = RiskModel.fit(model.lots, model.readings)
    explanations = (
        risk_model.explain(model).toPandas().sort_values(["lot_code", "rank_in_lot"])
    )
    per_lot = explanations.groupby("lot_code")
    reconstructed = 1 / (
        1 + np.exp(-per_lot.contribution.sum() - per_lot.base_log_odds.first())
    )
    predicted = dict(
        collect_sorted_tuples(
            risk_model.score(model.lots, model.readings), "lot_code", "fail_probability"
        )
    )
    assert reconstructed.to_dict() == pytest.approx(predicted)
    assert per_lot.fail_probability.first().to_dict() == pytest.approx(predicted)
    assert per_lot.contribution.apply(
        lambda contributions: contributions.abs().is_monotonic_decreasing
    ).all()

    importances = explanations.assign(
        size=explanations.contribution.abs() / per_lot.ngroups
    )
    for group_col, rank_col in (
        ("sensor_code", "sensor_rank"),
        ("process_step", "step_rank"),
    ):
        ranked = importances.groupby([rank_col, group_col])["size"].sum()
        assert ranked.is_monotonic_decreasing
        assert list(ranked.index.get_level_values(rank_col)) == list(
            range(1, len(ranked) + 1)
        )


def test_anomaly_scores_match_eigendecomposition(spark, data_dir):
    features, _ = feature_matrix(data_dir)
    variances, components = np.linalg.eigh(np.cov(features.T))
    projections = features.to_numpy() @ components[:, -3:]
    scores = (
        learning.lot_anomaly_scores(spark, data_dir)
        .toPandas()
        .set_index("lot_code")
        .loc[features.index]
    )
    assert np.allclose(
        scores.pattern_score, (projections**2 / variances[-3:]).sum(axis=1)
    )
    assert np.allclose(
        scores.residual_score,
        ((features - projections @ components[:, -3:].T) ** 2).sum(axis=1),
    )


def test_anomaly_scores_exclude_zero_variance_components(spark):
    lots, readings = make_single_sensor_data(spark, [1.0, 2.0, 3.0, None])
    collinear_readings = readings.union(readings.withColumn("sensor_id", F.lit(2)))
    scores = [
        row[1:]
        for row in collect_sorted_tuples(
            patterns.anomaly_scores(lots, collinear_readings)
        )
    ]
    assert np.allclose(scores, [(1.5, 0), (0, 0), (1.5, 0), (0, 0)])


def test_clusters_are_compact_and_assign_lots_to_nearest_centroid(spark, sample):
    features, failed = feature_matrix(sample)
    clusters = (
        learning.lot_clusters(spark, sample)
        .toPandas()
        .set_index("lot_code")
        .loc[features.index]
    )
    centroids = features.groupby(clusters.cluster_id).mean()
    assert list(centroids.index) == [1, 2, 3, 4]

    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(features)), clusters.cluster_id - 1]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.85 * (features.to_numpy() ** 2).sum()
    expected_yield = 100 * (~failed).groupby(clusters.cluster_id).transform("mean")
    assert np.allclose(clusters.cluster_yield_pct, expected_yield, atol=0.005)


@pytest.mark.parametrize(
    ("values", "n_clusters"),
    [([0.1] * 5, 1), ([0.1, 0.7] * 20, 2), ([0.0] * 300 + [1e-9, 2e-9, 1e3], 4)],
)
def test_cluster_count_matches_distinct_vector_count(spark, values, n_clusters):
    clusters = patterns.cluster_lots(
        *make_single_sensor_data(spark, values), max_starts=1
    )
    assert {row.cluster_id for row in clusters.collect()} == set(
        range(1, n_clusters + 1)
    )


def test_feature_assembly_limits_shuffle_records_per_task(spark, tmp_path, request):
    _, lots, readings = read_model(
        spark, write_data_dir(tmp_path, generate_dense_tables())
    )
    feature_space = FeatureSpace.of(lots, readings)

    def collect_features() -> dict:
        vectors = feature_space.sparse_vectors(
            lots, get_readings_for_lots(lots.select("lot_id"), readings)
        )
        return dict(vectors.select("lot_id", "features").collect())

    expected = collect_features()
    for fixture in ("no_broadcasts", "small_tasks"):
        request.getfixturevalue(fixture)
    with event_log(spark) as events:
        assert collect_features() == expected
    assert max(get_shuffle_records_read(events)) < N_READINGS / 8


def test_readings_use_bitmap_filter_when_lots_exceed_broadcast_limit(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr("lotwise.plans.joins.BROADCAST_BYTES", 2_000)
    readings = spark.range(4000).selectExpr(
        "id", "nullif(id div 2 - 1000, 3) AS lot_id"
    )
    lots = spark.range(-900, 900, 3).selectExpr("nullif(id, 6) AS lot_id")
    for selected_lots in (lots, lots.union(lots.where("lot_id = 9"))):
        assert_same_frames(
            get_readings_for_lots(selected_lots, readings),
            readings.join(selected_lots, "lot_id"),
        )
    assert "SortMergeJoin" not in physical_plan(get_readings_for_lots(lots, readings))
