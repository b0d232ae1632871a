"""Test approximate queries against brute force, synthetic ground truth or held-out values."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, months_between

from cubemill.learning import clusters, imputation, revision_risk
from cubemill.learning.breaks import structural_breaks
from cubemill.learning.comovement import find_group_representatives
from cubemill.learning.forecast import forecast
from cubemill.queries import estimates
from cubemill.queries.plain_sql import with_shared_ctes
from cubemill.schemas import CELL_KEY, SERIES_KEY
from tests.builders import JUNE, delivery, feed, raw, series, values
from tests.compare import run_sql

SEASONAL_OFFSETS = [0, 1, 3, 2, 0, -1, -2, -4, -1, 0, 1, 5]


def run_reference_sql(sql, data_dir):
    return run_sql(with_shared_ctes(sql), data_dir).to_pandas()


def make_noiseless_series(n_months):
    """Return a series with only a linear trend and a seasonal component."""
    return [100 + i / 2 + SEASONAL_OFFSETS[i % 12] for i in range(n_months)]


def median_absolute_errors(df, *columns):
    scored = df.select("actual_value", *columns).dropna().toPandas().astype(float)
    assert len(scored) >= 1000
    return [(scored[name] - scored["actual_value"]).abs().median() for name in columns]


def test_cube_profile_is_close_to_exact_counts(spark, data_dir):
    rows = run_reference_sql("SELECT * FROM delivered WHERE has_codes", data_dir)
    profile = (
        estimates.approx_cube_profile(spark, data_dir)
        .toPandas()
        .sort_values("dataset_id")
    )
    assert list(profile["delivered_rows"]) == list(rows.groupby("dataset_id").size())
    for column, key in (
        ("series_estimate", CELL_KEY[:-1]),
        ("cell_estimate", CELL_KEY),
    ):
        exact_counts = rows.drop_duplicates(list(key)).groupby("dataset_id").size()
        assert list(profile[column]) == pytest.approx(
            list(exact_counts), rel=0.05, abs=3
        )


def test_coverage_growth_is_close_to_exact_counts(spark, data_dir):
    rows = run_reference_sql("SELECT * FROM delivered WHERE has_codes", data_dir)
    rows_by_month = rows.groupby(rows["run_at"].dt.strftime("%Y-%m-01"))
    growth = sorted(estimates.approx_coverage_growth(spark, data_dir).collect())
    seen = set()
    for actual, (month, month_rows) in zip(growth, rows_by_month, strict=True):
        keys = set(month_rows[list(CELL_KEY)].itertuples(index=False))
        seen |= keys
        assert (str(actual.run_month), actual.delivered_rows) == (
            month,
            len(month_rows),
        )
        assert actual[2:] == pytest.approx((len(keys), len(seen)), rel=0.03)


def test_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    rates_by_month = run_reference_sql("SELECT * FROM yearly_rates", data_dir).groupby(
        "period"
    )["rate"]
    quantiles = sorted(estimates.approx_change_quantiles(spark, data_dir).collect())
    for actual, (period, rates) in zip(quantiles, rates_by_month, strict=True):
        assert (actual.period, actual.rates) == (period, len(rates))
        for probability, quantile in zip((0.05, 0.5, 0.95), actual[2:]):
            ranks = 1 + np.flatnonzero(np.abs(np.sort(rates) - quantile) <= 1e-9)
            assert (
                np.abs(ranks - probability * len(rates)).min() <= 0.01 * len(rates) + 1
            )


def test_forecasts_beat_last_value_baseline(spark, data_dir):
    forecasts = estimates.index_forecast(spark, data_dir)
    model_error, baseline_error = median_absolute_errors(
        forecasts, "forecast_value", "last_value"
    )
    assert model_error <= 0.6 * baseline_error
    assert np.isfinite(values(forecasts, "forecast_value")).all()


def test_forecasts_ignore_future_values_and_trailing_outlier(spark):
    past = make_noiseless_series(54)[:48]
    future = make_noiseless_series(54)[48:]
    cells = raw(
        spark,
        *series([*past, 0, 9999]),
        *series([*past[:-1], past[-1] * 10], dataset_id=2),
        *series([*past[:-1], None], dataset_id=3),
        *series([...] * 13 + past[13:], dataset_id=4),
    )
    forecasts = values(
        forecast(cells, date(2023, 12, 1)), "dataset_id", "period", "forecast_value"
    )
    assert [row[0] for row in forecasts] == [1] * 6 + [2] * 6
    assert [row[2] for row in forecasts] == pytest.approx(future * 2)


def test_imputation_beats_previous_value_baseline(spark, data_dir):
    imputed = estimates.missing_cell_imputation(spark, data_dir)
    model_error, baseline_error = median_absolute_errors(
        imputed, "imputed_value", "previous_value"
    )
    assert model_error <= 0.5 * baseline_error
    assert np.isfinite(values(imputed, "imputed_value")).all()

    expected = run_reference_sql("SELECT * FROM cells_to_impute ORDER BY ALL", data_dir)
    assert values(imputed, *expected.columns) == list(expected.itertuples(index=False))


def test_held_out_values_do_not_leak_into_imputation(spark):
    def run_imputation(held_out_value):
        observations = [
            None,
            *make_noiseless_series(48)[1:30],
            held_out_value,
            ...,
            None,
            *make_noiseless_series(48)[33:],
        ]
        cells = raw(spark, *series(observations), *series(observations, area_code="a"))
        imputed = imputation.impute(cells, hide=col("month") == 2020 * 12 + 30)
        return [
            row[2] for row in values(imputed, "area_code", "period", "imputed_value")
        ]

    expected = [make_noiseless_series(48)[i] for i in (0, 30, 32)]
    assert run_imputation(1) == run_imputation(9999) == pytest.approx(expected * 2)


def test_seasonal_clusters_have_low_within_cluster_variance(spark, data_dir):
    changes = run_reference_sql(
        "SELECT dataset_id, area_code, category_code, month(period) AS season, "
        "median(change::DECIMAL(34, 10))::DOUBLE AS step FROM monthly_changes GROUP BY ALL",
        data_dir,
    ).pivot(index=list(SERIES_KEY), columns="season", values="step")
    changes = changes[
        changes.notna().all(axis=1) & (changes.nunique(axis=1) > 1)
    ].sort_index()
    centred = changes.sub(changes.mean(axis=1), axis=0)
    profiles = centred.div(np.linalg.norm(centred, axis=1), axis=0)

    actual = estimates.seasonal_clusters(spark, data_dir).toPandas()
    actual = actual.set_index(list(SERIES_KEY)).sort_index()
    assert actual["peak_month"].to_dict() == changes.idxmax(axis=1).to_dict()
    centroids = profiles.groupby(actual["cluster_id"]).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == actual["cluster_id"]).mean() >= 0.95
    inertia = distances[np.arange(len(actual)), actual["cluster_id"]].sum()
    assert inertia <= 0.6 * ((profiles - profiles.mean()) ** 2).sum().sum()


@pytest.mark.parametrize(
    "figures, expected", [([5] * 30, []), (make_noiseless_series(30), [(12, 0)])]
)
def test_clustering_handles_too_few_profiles(spark, figures, expected):
    result = clusters.cluster_seasonal_profiles(raw(spark, *series(figures)))
    assert values(result.series, "peak_month", "cluster_id") == expected
    assert result.mean_profiles.count() == len(expected)


def test_common_factor_matches_first_singular_vector(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    changes = run_reference_sql(
        "SELECT * REPLACE (change::DOUBLE AS change) FROM monthly_changes "
        "SEMI JOIN major_groups USING (category_code) WHERE year(period) IN (2024, 2025)",
        data_dir,
    ).pivot(index=list(SERIES_KEY), columns="period", values="change")
    changes = changes[changes.notna().all(axis=1) & (changes.nunique(axis=1) > 1)]
    factors = (
        estimates.common_inflation_factor(spark, data_dir)
        .toPandas()
        .sort_values("period")
    )

    for (_, actual), (_, group) in zip(
        factors.groupby("category_code"), changes.groupby("category_code"), strict=True
    ):
        centred = group.sub(group.mean(axis=1), axis=0).to_numpy()
        scaled = centred / np.linalg.norm(centred, axis=1, keepdims=True)
        _, singular_values, (vector, *_) = np.linalg.svd(scaled, full_matrices=False)
        vector *= np.sign(vector[np.abs(vector).argmax()])
        assert list(actual["period"]) == list(group.columns)
        assert set(actual["series_count"]) == {len(group)}
        np.testing.assert_allclose(actual["factor_value"], vector, atol=1e-8)
        np.testing.assert_allclose(
            actual["explained_share"], singular_values[0] ** 2 / len(group)
        )


def test_correlated_cities_are_grouped_transitively():
    first = np.sin(np.arange(36))
    last = np.sin(np.arange(36) + 1)
    too_short = np.where(np.arange(36) < 23, first, np.nan)
    constant = np.full(36, 0.1)
    changes = np.array([constant, first, last, too_short, constant, first + last])
    assert np.corrcoef(first, last)[0, 1] < 0.8
    assert list(find_group_representatives(changes, 0.8, 24)) == [0, 1, 1, 3, 4, 1]


def test_revision_risk_ranks_revised_values_higher(spark, data_dir):
    scored = estimates.revision_risk_model(spark, data_dir)
    expected = run_reference_sql(
        "SELECT * FROM releases_to_score ORDER BY ALL", data_dir
    )
    assert values(scored, *expected.columns) == list(expected.itertuples(index=False))

    risks = pd.DataFrame(values(scored, "changed", "risk"), columns=["changed", "risk"])
    assert risks["risk"].between(0, 1).all()
    n_changed = risks["changed"].sum()
    n_unchanged = (~risks["changed"]).sum()
    mean_rank = risks["risk"].rank()[risks["changed"]].mean()
    roc_auc = (mean_rank - (n_changed + 1) / 2) / n_unchanged
    assert roc_auc >= 0.8


def test_risk_model_without_training_data_predicts_one_half(spark, tmp_path):
    pairs = revision_risk.build_release_pairs(
        feed(spark, delivery(1, "1.0"), delivery(2, "1", JUNE))
    )
    revision_risk.train(pairs.where(lit(False)), str(tmp_path / "model"))
    scored = revision_risk.score(pairs, str(tmp_path / "model"))
    assert values(scored, "changed", "risk") == [(False, pytest.approx(0.5))]


def test_detects_injected_breaks_and_ignores_outliers(spark):
    rng = np.random.default_rng(3)
    months = np.arange(84)
    n_trials = 20
    injected_effects = {
        "none": 0 * months,
        "outlier": 900 * (months == 40),
        "blip": 9 * np.isin(months, [40, 41]),
        "level": 6 * (months >= 40),
        "trend": 0.8 * np.maximum(months - 39, 0),
    }
    rows = []
    for name, effect in injected_effects.items():
        for trial in range(n_trials):
            observations = (
                make_noiseless_series(84) + effect + rng.normal(0, 0.2, 84).cumsum()
            ).round(1)
            rows += series(observations, dataset_id=trial, category_code=name)
    breaks = structural_breaks(raw(spark, *rows)).toPandas()
    month_errors = breaks["period"].map(
        lambda period: abs((period.year - 2023) * 12 + period.month - 5)
    )

    level_breaks = breaks[breaks["break_kind"] == "level"]
    assert list(level_breaks["category_code"]) == ["level"] * n_trials
    assert (month_errors[level_breaks.index] == 0).all()
    assert level_breaks["shift"].median() == pytest.approx(6, abs=0.5)

    is_injected_trend = (breaks["category_code"] == "trend") & (month_errors <= 4)
    assert is_injected_trend.sum() >= 0.9 * n_trials
    assert breaks["shift"][is_injected_trend].median() == pytest.approx(0.8, abs=0.2)
    assert len(breaks) - len(level_breaks) - is_injected_trend.sum() <= 2


def test_query_detects_level_shifts_in_short_series_and_near_boundaries(
    spark, tmp_path
):
    rng = np.random.default_rng(4)
    rows = []
    expected = [(4, "0002", 2)]
    for length in (12, 24, 35, 84):
        months, outlier_positions = np.arange(length), (0, 1, 6, length - 2, length - 1)
        injected_effects = {
            "none": 0 * months,
            "high summer": 40 * np.isin(months % 12, [5, 6, 7]),
            **{f"outlier at {i}": 900 * (months == i) for i in outlier_positions},
            **{f"level at {i}": 40 * (months >= i) for i in (2, 6, length - 2)},
        }
        for name, effect in injected_effects.items():
            observations = (
                make_noiseless_series(length)
                + effect
                + rng.normal(0, 0.2, length).cumsum()
            ).round(1)
            rows += series(observations, dataset_id=length, category_code=name)
        expected += [(length, f"level at {i}", i) for i in (2, 6, length - 2)]
    rows += series([100, 100, 120, 120], dataset_id=4) + series([100], dataset_id=1)
    raw(spark, *rows).write.parquet(str(tmp_path / "raw_cells.parquet"))

    level_breaks = estimates.structural_breaks(spark, str(tmp_path)).where(
        "break_kind = 'level'"
    )
    month_offset = months_between("period", lit(date(2020, 1, 1)))
    assert values(level_breaks, "dataset_id", "category_code", month_offset) == sorted(
        expected
    )
