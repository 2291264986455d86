"""Tests comparing sketches with exact results, and models with baselines on held-out orders."""

import bisect
import json
import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    utc_datetime,
    list_data_files,
    collect_sorted_rows,
    run_sql,
)
from tidemill.plans import sql_fragments as sql
from tidemill.plans.orders import estimates, forecast, models, queries
from tidemill.plans.orders.queries import FIRST_FORECAST_DAY, TRAINING_END
from tidemill.plans.orders.queries_sql import ORDERS
from tidemill.sources import load_table

TRAINING_PREDICATE = "order_day < DATE '2020-10-01'"


def select(data_dir: str, statement: str) -> list[tuple]:
    return collect_sorted_rows(run_sql(data_dir, f"WITH {ORDERS} {statement}"))


def read_evaluation(path: str) -> dict:
    return json.loads("".join(file.read_text() for file in list_data_files(path)))


def test_approx_distinct_counts(spark, data_dir):
    exact = select(
        data_dir,
        f"""SELECT upper(country_code), {sql.utc_period_start_sql("month", "received_at")}, count(*),
                   count(DISTINCT flight_code), count(DISTINCT destination_route),
                   count(DISTINCT acquisition_source)
            FROM flight_orders GROUP BY ALL""",
    )
    estimated = collect_sorted_rows(queries.approx_bookings_by_country(spark, data_dir))
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


def test_lead_time_quantiles(spark, data_dir):
    departure = f"{sql.parse_date_sql('departure_date')} + ({sql.normalize_time_sql('departure_time')})::TIME"
    statement = f"""SELECT {sql.acquisition_channel_sql("acquisition_type")},
        epoch_us({departure}) - epoch_us(ordered_at) AS lead FROM flight_orders WHERE lead >= 0"""
    lead_times = defaultdict(list)
    for channel, micros in select(data_dir, statement):
        lead_times[channel].append(micros // 1_000_000)
    result = collect_sorted_rows(queries.approx_lead_time_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in result} == {
        channel: len(values) for channel, values in lead_times.items()
    }
    for channel, n_rows, *quantiles in result:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert quantile in lead_times[channel]
            assert (
                bisect.bisect_left(lead_times[channel], quantile)
                <= (probability + 0.005) * n_rows
            )
            assert (
                bisect.bisect_right(lead_times[channel], quantile)
                >= (probability - 0.005) * n_rows
            )


def assert_frequency_estimates(estimated: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {value for value, n in exact_counts.items() if n >= 0.01 * total} <= {
        row[0] for row in estimated
    }
    for value, estimate, n_rows in estimated:
        assert n_rows == total
        assert exact_counts[value] >= 0.005 * total
        assert abs(estimate - exact_counts[value]) <= 0.0025 * total


def test_frequent_values(spark, data_dir):
    result = collect_sorted_rows(queries.approx_frequent_sources(spark, data_dir))
    for col in estimates.LONG_TAILED_COLUMNS:
        values = select(
            data_dir, f"SELECT {col} FROM flight_orders WHERE {col} IS NOT NULL"
        )
        assert_frequency_estimates(
            [row[1:] for row in result if row[0] == col], Counter(v for (v,) in values)
        )


def test_frequent_values_when_cardinality_exceeds_sketch_size(spark):
    value_expr = "CASE WHEN id < 2000 THEN 'just in' WHEN id < 2999 THEN 'just out' ELSE string(id) END"
    df = spark.range(200_000, numPartitions=3).selectExpr(f"{value_expr} AS source")
    estimated = [
        row[1:]
        for row in collect_sorted_rows(estimates.frequent_values(df, ["source"]))
    ]
    assert_frequency_estimates(estimated, Counter(df.toArrow().column(0).to_pylist()))


def test_promo_model_outperforms_channel_rate_baseline(spark, larger_dir, output):
    held_out = select(
        larger_dir,
        f"""SELECT order_id, has_promo,
                   (count(*) FILTER (has_promo = 1 AND {TRAINING_PREDICATE}) OVER channel + 1)
                   / (count(*) FILTER ({TRAINING_PREDICATE}) OVER channel + 2)
            FROM orders WHERE has_promo IS NOT NULL
            WINDOW channel AS (PARTITION BY acquisition_type) QUALIFY NOT {TRAINING_PREDICATE}""",
    )
    orders_df = load_table(spark, larger_dir, "flight_orders")
    predictions = collect_sorted_rows(
        models.promo_propensity(orders_df, TRAINING_END, output)
    )
    assert [row[:2] for row in predictions] == [row[:2] for row in held_out]
    model_loss, baseline_loss = (
        np.mean(
            [
                -math.log(probability if label else 1 - probability)
                for _, label, probability in rows
            ]
        )
        for rows in (predictions, held_out)
    )
    assert model_loss < baseline_loss
    expected_metrics = {
        "n_orders": len(predictions),
        "model_log_loss": model_loss,
        "baseline_log_loss": baseline_loss,
    }
    assert read_evaluation(f"{output}/promo_evaluation") == pytest.approx(
        expected_metrics
    )


def test_cabin_model_outperforms_country_mode_baseline(spark, larger_dir, output):
    orders = select(
        larger_dir,
        f"""SELECT DISTINCT order_id, {sql.ticket_class_code_sql("ticket_class")}, country_code,
                   {sql.to_utc_sql("ordered_at")} < DATE '2020-10-01' FROM flight_orders""",
    )
    counts_by_country = defaultdict(Counter)
    overall_counts = Counter()
    for _, cabin, country, in_training_period in orders:
        if cabin and in_training_period:
            counts_by_country[country][cabin] += 1
            overall_counts[cabin] += 1
    counts_by_country[None] = overall_counts
    mode_by_country = {
        country: min(counts, key=lambda cabin: (-counts[cabin], cabin))
        for country, counts in counts_by_country.items()
    }
    orders_to_score = [order for order in orders if not (order[1] and order[3])]

    orders_df = load_table(spark, larger_dir, "flight_orders")
    predictions = collect_sorted_rows(
        models.impute_cabins(orders_df, TRAINING_END, output)
    )
    assert [row[:2] for row in predictions] == [order[:2] for order in orders_to_score]
    assert all(
        cabin in (1, 2, 3, 4) and 0.25 <= probability <= 1
        for *_, cabin, probability in predictions
    )
    is_correct = [label == cabin for _, label, cabin, _ in predictions if label]
    baseline_accuracy = np.mean(
        [
            mode_by_country.get(country, mode_by_country[None]) == label
            for _, label, country, _ in orders_to_score
            if label
        ]
    )
    assert np.mean(is_correct) > baseline_accuracy
    expected_metrics = {
        "n_orders": len(is_correct),
        "model_accuracy": np.mean(is_correct),
        "baseline_accuracy": baseline_accuracy,
    }
    assert read_evaluation(f"{output}/cabin_evaluation") == pytest.approx(
        expected_metrics
    )


@pytest.mark.parametrize(
    ("model", "target"),
    [(models.promo_propensity, "has_promo"), (models.impute_cabins, "ticket_class")],
)
def test_held_out_labels_do_not_leak_into_model(spark, odd_dir, output, model, target):
    orders_df = load_table(spark, odd_dir, "flight_orders")
    is_held_out = (F.col("ordered_at") >= TRAINING_END) & F.col(target).isNotNull()
    relabelled_df = orders_df.withColumn(
        target, F.when(is_held_out, "F1").otherwise(F.col(target))
    )
    original_scores, relabelled_scores = (
        {
            row[0]: row[-1]
            for row in collect_sorted_rows(model(df, TRAINING_END, output))
        }
        for df in (orders_df, relabelled_df)
    )
    assert original_scores == pytest.approx(relabelled_scores, abs=1e-6)
    assert all(0 < probability < 1 for probability in original_scores.values())


def test_forecast_includes_actuals_and_baseline(spark, data_dir):
    counts = Counter(select(data_dir, "SELECT country_code, order_day FROM orders"))
    training_countries = {
        country
        for country, day in counts
        if country is not None and day and day < FIRST_FORECAST_DAY
    }
    expected = [
        (
            country,
            day,
            counts[country, day],
            sum(
                counts[country, day - timedelta(7 * (day_offset // 7 + lag_weeks))]
                for lag_weeks in range(1, 9)
            )
            / 8,
        )
        for country in training_countries
        for day_offset in range(28)
        if (day := FIRST_FORECAST_DAY + timedelta(day_offset))
    ]
    result = collect_sorted_rows(queries.order_volume_forecast(spark, data_dir))
    assert_same_rows([row[:4] for row in result], expected)
    assert all(0 <= row[4] < math.inf for row in result)


@pytest.mark.parametrize(
    "first_day", [date(2020, 4, 1), date(2020, 9, 1), FIRST_FORECAST_DAY]
)
def test_forecast_outperforms_baseline_without_data_leakage(
    spark, larger_dir, first_day
):
    orders_df = load_table(spark, larger_dir, "flight_orders")
    forecast_df = forecast.forecast_volume(orders_df, first_day)
    actual, baseline, predicted = np.array(
        [row[2:] for row in collect_sorted_rows(forecast_df)]
    ).T
    assert np.sum((predicted - actual) ** 2) < np.sum((baseline - actual) ** 2)
    history_df = orders_df.filter(
        F.col("ordered_at")
        < utc_datetime(first_day.year, first_day.month, first_day.day)
    )
    assert_same_rows(
        forecast.forecast_volume(history_df, first_day).drop("actual"),
        forecast_df.drop("actual"),
    )


def test_route_clustering_converges(spark, larger_dir, output):
    result = collect_sorted_rows(
        models.segment_routes(load_table(spark, larger_dir, "flight_orders"), output)
    )
    routes_sql = """SELECT destination_route, count(*), avg((ticket_class <= 2)::INT),
                       avg((ticket_class = 4)::INT), avg(has_promo)
                FROM orders WHERE destination_route || ticket_class || has_promo IS NOT NULL
                GROUP BY ALL HAVING count(*) >= 10"""
    assert_same_rows([row[:5] for row in result], select(larger_dir, routes_sql))

    points = np.array([row[2:5] for row in result])
    segments = np.array([row[5] for row in result])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), segments]
    assert np.all(assigned_distances <= distances.min(axis=1) + 0.02)
    assert np.sum(assigned_distances**2) <= 0.6 * np.sum(
        (points - points.mean(axis=0)) ** 2
    )
    assert np.allclose(
        [
            row[2:]
            for row in collect_sorted_rows(
                spark.read.parquet(f"{output}/segment_centres")
            )
        ],
        centroids,
    )


def test_route_segments_are_assigned_for_small_input(spark, odd_dir):
    segments = [
        row[-1] for row in collect_sorted_rows(queries.route_segments(spark, odd_dir))
    ]
    assert segments and set(segments) <= set(range(5))


@pytest.mark.parametrize(
    "query",
    [
        queries.airport_rank,
        queries.approx_frequent_sources,
        queries.order_dates_free_form,
        queries.order_json_arrays,
        queries.order_volume_forecast,
        queries.promo_propensity_model,
        queries.route_segments,
        queries.ticket_class_imputation,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
