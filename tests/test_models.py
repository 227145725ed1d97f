"""Model tests: holdout accuracy, data leakage and edge cases."""

import math
from collections import Counter
from datetime import date
from itertools import product
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from areascore import Settings
from areascore.analysis.repeat_sales import compute_quarterly_index
from areascore.models import bootstrap, forecast, nature, segments, valuation
from areascore.plans import housing, learning, preferences
from areascore.plans.study import Study
from areascore.sources.tables import CRIME_COUNTS, PROPERTY_SALES
from areascore.stages.pillars import SCORE_COLUMNS
from tests.datasets import MONTHS, make_boundary, make_sale, write_tables
from tests.support import (
    assert_rows_equal,
    create_local_df,
    sample_dir,
    run_reference_sql,
)

CUTOFF = date(2025, 5, 17)


class TestValuation:
    def test_outperforms_suburb_median_baseline(self, spark, reported):
        predictions = learning.sale_price_model(spark, sample_dir("sf0.01")).toPandas()
        model_error, baseline_error = (
            (predictions[column] / predictions.price - 1).abs().median()
            for column in ("predicted_price", "baseline_price")
        )
        assert model_error < 0.6 * baseline_error
        metrics = {
            "n_sales": len(predictions),
            "model_error": model_error,
            "baseline_error": baseline_error,
        }
        assert reported("sale_price_model") == [pytest.approx(metrics)]

    def test_holdout_prices_do_not_leak_into_predictions(self, spark, awkward_dir):
        sales = Study(spark, awkward_dir, needs=valuation.INPUT_COLUMNS).staged_sales()
        is_holdout = F.col("contract_date") >= CUTOFF
        altered = sales.withColumn(
            "price", F.when(is_holdout, 1234).otherwise(F.col("price"))
        )
        original_rows, altered_rows = (
            valuation.predict_recent_sale_prices(df, Settings()).drop("price").collect()
            for df in (sales, altered)
        )
        assert_rows_equal(original_rows, altered_rows)
        assert len(original_rows) == len(
            run_reference_sql("current_window_sales", awkward_dir)
        )
        assert all(0 < row.predicted_price < math.inf for row in original_rows)

    @pytest.mark.parametrize("earlier", [[], [400_000], [400_000, 900_000]])
    def test_unseen_suburb_falls_back_to_market_price(self, spark, tmp_path, earlier):
        input_dir = write_tables(
            tmp_path,
            suburb_boundaries=[make_boundary("1", "Old"), make_boundary("2", "New")],
            property_sales=[
                make_sale("NEW"),
                *(make_sale("OLD", price, "2024-01-01") for price in earlier),
            ],
        )
        predictions = learning.sale_price_model(spark, input_dir)
        expected = (
            (median(earlier), math.exp(np.log(earlier).mean()))
            if earlier
            else (None, None)
        )
        assert_rows_equal(
            predictions.select("baseline_price", "predicted_price"), [expected]
        )


class TestNatures:
    def test_precision_and_recall_per_class(self, spark, reported):
        rows = learning.property_nature_classifier(
            spark, sample_dir("sf0.01")
        ).toPandas()
        rows = rows[rows.nature_of_property.isin(nature.NATURES)]
        (metrics,) = reported("property_nature_classifier")
        for label in nature.NATURES:
            actual = rows.nature_of_property == label
            predicted = rows.predicted_nature == label
            expected = {
                "precision": actual[predicted].mean(),
                "recall": predicted[actual].mean(),
            }
            assert metrics["natures"][label] == pytest.approx(expected)
            assert min(expected.values()) > 0.8

    def test_holdout_labels_do_not_leak_into_predictions(self, spark, awkward_dir):
        raw = Study(spark, awkward_dir, needs=nature.INPUT_COLUMNS).read(PROPERTY_SALES)
        masked_label = F.when(
            F.col("download_date_time") < CUTOFF, F.col("nature_of_property")
        )
        original_rows, masked_rows = (
            nature.predict_natures(df, CUTOFF).drop("nature_of_property").collect()
            for df in (raw, raw.withColumn("nature_of_property", masked_label))
        )
        assert_rows_equal(original_rows, masked_rows)
        assert {row.predicted_nature for row in original_rows} <= set(nature.NATURES)

    @pytest.mark.parametrize(("seen", "predicted"), [("V", "V"), ("r", None)])
    def test_handles_one_or_zero_training_classes(
        self, spark, awkward_dir, seen, predicted
    ):
        raw = Study(spark, awkward_dir, needs=nature.INPUT_COLUMNS).read(PROPERTY_SALES)
        predictions = nature.predict_natures(
            raw.filter(raw.nature_of_property == seen), CUTOFF
        )
        assert {row.predicted_nature for row in predictions.collect()} == {predicted}


class TestForecast:
    def test_outperforms_seasonal_naive_baseline(self, spark, reported):
        rows = learning.crime_forecast(spark, sample_dir("sf0.01")).toPandas()
        errors = {
            f"{column}_error": (rows[column] - rows.actual).abs().sum()
            for column in ("forecast", "baseline")
        }
        assert errors["forecast_error"] < 0.85 * errors["baseline_error"]
        assert reported("crime_forecast") == [pytest.approx(errors)]

    def test_holdout_months_do_not_leak_into_forecast(self, spark, awkward_dir):
        analysis = Study(spark, awkward_dir)
        counts = analysis.read(CRIME_COUNTS)
        altered = counts.withColumns(
            dict.fromkeys(MONTHS[-12:], F.lit(999).cast("bigint"))
        )
        result, altered_result = (
            forecast.forecast_last_year(df, analysis.suburbs)
            for df in (counts, altered)
        )
        assert_rows_equal(result.drop("actual"), altered_result.drop("actual"))
        assert all(0 <= row.forecast < math.inf for row in result.collect())

        monthly_rows = run_reference_sql("monthly_offences", awkward_dir).to_pylist()
        series = {
            (row["suburb_id"], row["month_start"]): row["offences"]
            for row in monthly_rows
        }
        expected = [
            (suburb, month, offences, series[suburb, month.replace(year=2024)])
            for (suburb, month), offences in series.items()
            if month.year == 2025
        ]
        assert_rows_equal(result.drop("forecast"), expected)


class TestSegments:
    def test_clusters_are_compact_and_converged(self, spark, reported):
        rows = learning.suburb_segments(spark, sample_dir("sf0.01")).toPandas()
        points = rows[list(SCORE_COLUMNS)]
        centroids = points.groupby(rows.segment).mean()
        distances = np.linalg.norm(
            points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        )
        assert list(centroids.index) == list(range(6))
        assert list(rows.centre_distance) == pytest.approx(
            distances[rows.index, rows.segment]
        )
        assert (distances.argmin(axis=1) == rows.segment).mean() >= 0.97
        assert (rows.centre_distance**2).sum() < 0.55 * points.var(
            ddof=0
        ).sum() * len(points)
        (metrics,) = reported("suburb_segments")
        assert sum(centroid["size"] for centroid in metrics["centres"]) == len(rows)

    @pytest.mark.parametrize("n_distinct", [1, 3, 6])
    def test_up_to_k_distinct_points_each_get_a_cluster(self, spark, n_distinct):
        scores = [0.0] * 200 + [10.0**-power for power in range(n_distinct - 1)]
        rows = [
            (str(index), score, None, 5.0, 5.0) for index, score in enumerate(scores)
        ]
        schema = ", ".join(
            ["suburb_id string", *(f"{name} double" for name in SCORE_COLUMNS)]
        )
        assigned, centroids = segments.segment_suburbs(
            create_local_df(spark, rows, schema), 6, seed=1
        )
        assert [centroid.segment for centroid in centroids] == list(range(n_distinct))
        assert_rows_equal(
            assigned.select("commute_norm", "centre_distance"), [(50, 0)] * len(rows)
        )


class TestRepeatSalesIndex:
    def test_matches_least_squares_on_unaggregated_pairs(self, spark, awkward_dir):
        def truncate_to_quarter(day):
            return date(day.year, (day.month - 1) // 3 * 3 + 1, 1)

        pairs = [
            (
                truncate_to_quarter(p["bought_date"]),
                truncate_to_quarter(p["sold_date"]),
                p["bought_price"],
                p["sold_price"],
            )
            for p in run_reference_sql("repeat_sale_pairs", awkward_dir).to_pylist()
        ]
        pairs = [p for p in pairs if p[0] != p[1] and max(p[2:]) <= 3 * min(p[2:])]
        quarters = sorted({q for pair in pairs for q in pair[:2]})
        design = np.array(
            [[(q == p[1]) - (q == p[0]) for q in quarters] for p in pairs]
        )
        log_levels = np.linalg.lstsq(
            design[:, 1:], [math.log(p[3] / p[2]) for p in pairs]
        )[0]
        expected = zip(
            quarters, np.abs(design).sum(axis=0), [100, *100 * np.exp(log_levels)]
        )
        assert_rows_equal(housing.repeat_sales_index(spark, awkward_dir), expected)

    def test_index_is_null_for_quarters_disconnected_from_base(self, spark):
        q1, q2, q3, q4 = (date(2024, month, 1) for month in (1, 4, 7, 10))
        schema = (
            "bought_date date, sold_date date, bought_price bigint, sold_price bigint"
        )
        pairs = create_local_df(
            spark, [(q1, q4, 10, 30), (q2, q3, 10, 11), (q1, q2, 10, 31)], schema
        )
        expected = [(q1, 1, 100), (q2, 1, None), (q3, 1, None), (q4, 1, 300)]
        assert_rows_equal(compute_quarterly_index(pairs, 3), expected)


class TestBootstrap:
    def test_draws_match_exact_bootstrap_distribution(self, spark):
        prices = {
            "one": [5],
            "odd": [1, 2, 2, 7, 9],
            "even": [1, 4, 4, 10],
            "many": range(5001),
        }
        rows = [
            (suburb, "current", price) for suburb in prices for price in prices[suburb]
        ]
        sales = create_local_df(
            spark, rows, "suburb_id string, price_window string, price bigint"
        )
        medians = bootstrap.bootstrap_medians(sales, resamples=20_000, spread=0, seed=1)
        for suburb, (observed, *draws) in medians.select(
            "suburb_id", "current"
        ).collect():
            values, n = prices[suburb], len(prices[suburb])
            assert observed == median(values)
            if suburb == "many":
                assert np.std(draws) == pytest.approx(math.sqrt(n) / 2, rel=0.03)
                continue
            exact = Counter(map(median, product(values, repeat=n)))
            frequencies = {
                value: count / len(draws) for value, count in Counter(draws).items()
            }
            assert frequencies == pytest.approx(
                {m: c / n**n for m, c in exact.items()}, abs=0.012
            )

    def test_confidence_intervals_cover_most_observed_ranks(self, spark, awkward_dir):
        rows = preferences.rank_uncertainty(spark, awkward_dir, resamples=50).toPandas()
        ranks = run_reference_sql("composite_ranking", awkward_dir).to_pandas()
        best_ranks = ranks.groupby("suburb_id")["rank"].min()
        assert dict(zip(rows.suburb_id, rows["rank"])) == best_ranks.to_dict()
        assert rows.rank_median.between(rows.rank_low, rows.rank_high).all()
        assert rows["rank"].between(rows.rank_low, rows.rank_high).mean() > 0.8
        assert (rows.rank_high > rows.rank_low).any() and rows.top_share.between(
            0, 1
        ).all()

    def test_single_sale_suburb_has_widest_interval(self, spark, tmp_path):
        base_prices = {f"Busy {step}": 600_000 + 30_000 * step for step in range(12)}
        factors = np.linspace(0.6, 1.4, 300)
        sales = [
            make_sale(name, round(base_prices[name] * factor))
            for name in base_prices
            for factor in factors
        ]
        input_dir = write_tables(
            tmp_path,
            suburb_boundaries=[
                make_boundary(name, name) for name in [*base_prices, "Quiet"]
            ],
            property_sales=[*sales, make_sale("Quiet", 765_000)],
        )
        rows = preferences.rank_uncertainty(spark, input_dir).collect()
        widths = {row.suburb_id: row.rank_high - row.rank_low for row in rows}
        assert widths.pop("Quiet") > 2 * max(widths.values())
