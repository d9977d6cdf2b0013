import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tallyhouse.functions.sql import AMOUNT
from tallyhouse.models.anomalies import score_transactions, transaction_anomaly_scores
from tallyhouse.models.forecast import forecast_volume
from tallyhouse.models.occupations import fit, occupation_imputation, predict
from tallyhouse.models.segments import customer_segments, segment_customers
from tallyhouse.reports.sql import CUSTOMERS
from tallyhouse.schemas import BRONZE, DIM_JUNK, FACT, SILVER
from tests.support import (
    assert_same_rows,
    make_bronze_row,
    make_fact_row,
    make_df,
    md5,
    collect_sorted_rows,
    run_sql,
    make_silver_row,
    write_data_folder,
)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact_and_non_empty(spark, sample_data, scale):
    rows = collect_sorted_rows(customer_segments(spark, str(sample_data / scale)))
    features = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    log_features = np.sign(features) * np.log1p(np.abs(features))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(rows)), labels].sum() <= 0.55 * (points**2).sum()


def test_segment_features_ignore_non_finite_amounts_and_balances(
    spark, awkward_data, empty_data
):
    features_sql = f"""
        SELECT customer_key, count(*), avg({AMOUNT}),
               avg(if(isfinite(account_balance), account_balance, 0))
        FROM fact_published WHERE customer_key IS NOT NULL GROUP BY ALL"""
    for data_dir in (awkward_data, empty_data):
        actual_df = customer_segments(spark, data_dir).drop("segment")
        assert_same_rows(actual_df, run_sql(data_dir, features_sql))


@pytest.mark.parametrize(
    ("amounts", "segments"), [([1.0], 1), ([0.1] * 9, 1), ([1.0, 1.0, 2.0], 2)]
)
def test_fewer_distinct_customers_than_segments(spark, amounts, segments):
    rows = [
        make_fact_row("T", customer_key=str(i), transaction_amount=x)
        for i, x in enumerate(amounts)
    ]
    actual = segment_customers(make_df(spark, FACT, rows)).collect()
    assert (
        len(actual) == len(amounts) and len({row.segment for row in actual}) == segments
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_holdout_accuracy_beats_majority_class_baseline(spark, sample_data, scale):
    rows = occupation_imputation(spark, str(sample_data / scale)).collect()
    train_counts = Counter(
        row.stored_occupation for row in rows if row.split == "train"
    )
    [(majority_class, _)] = train_counts.most_common(1)
    holdout_rows = [row for row in rows if row.split == "test"]
    model_correct = sum(
        row.predicted_occupation == row.stored_occupation for row in holdout_rows
    )
    baseline_correct = sum(
        row.stored_occupation == majority_class for row in holdout_rows
    )
    assert {row.predicted_occupation for row in rows} <= set(train_counts)
    assert model_correct - baseline_correct >= 0.15 * len(holdout_rows)


def test_holdout_labels_do_not_leak_into_predictions(spark, sample_data, tmp_path):
    source_dir = str(sample_data / "sf0.01")
    relabel_sql = """
        SELECT * REPLACE (if(customer_key < '4', 'Juggler', customer_occupation)
                          AS customer_occupation) FROM dim_customer"""
    relabelled_dir = write_data_folder(
        tmp_path,
        dim_customer=run_sql(source_dir, relabel_sql).to_pylist(),
        fact_published=run_sql(source_dir, "FROM fact_published").to_pylist(),
    )
    before_df, after_df = (
        occupation_imputation(spark, data_dir).select(
            "customer_key", "predicted_occupation"
        )
        for data_dir in (source_dir, relabelled_dir)
    )
    assert_same_rows(after_df, before_df)


def test_every_customer_gets_prediction_unless_training_set_is_empty(
    spark, awkward_data, tmp_path
):
    expected_sql = f"""
        SELECT customer_key, customer_occupation FROM {CUSTOMERS} WHERE customer_key NOT NULL"""
    actual = collect_sorted_rows(occupation_imputation(spark, awkward_data))
    assert_same_rows([row[:2] for row in actual], run_sql(awkward_data, expected_sql))
    assert all(row[3] is not None for row in actual)

    customer = {
        "customer_key": "0a",
        "customer_age": 30,
        "customer_occupation": "Teacher",
    }
    untrained_df = occupation_imputation(
        spark, write_data_folder(tmp_path, dim_customer=[customer])
    )
    assert collect_sorted_rows(untrained_df) == [("0a", "Teacher", "test", None)]


def test_rare_occupation_is_predicted_when_separable(spark):
    features_df = spark.range(12_000).selectExpr(
        "string(id) AS customer_key",
        "if(id < 8, 'Sage', if(id % 2 = 0, 'Clerk', 'Nurse')) AS stored_occupation",
        "double(if(id < 8, 100, 25 + id % 31)) AS age",
        "1.0D AS log_amount",
        "1.0D AS log_balance",
    )
    predictions_df = predict(features_df, fit(features_df)).filter(
        "predicted_occupation = 'Sage'"
    )
    assert [row.stored_occupation for row in predictions_df.collect()] == ["Sage"] * 8
    assert (
        sum(row.customers for row in fit(features_df, max_examples=100).collect())
        == 100
    )


@pytest.mark.parametrize("history_days", [13, 14, 40])
def test_forecast_matches_ordinary_least_squares(spark, history_days):
    start, rng = date(2027, 2, 20), random.Random(7)
    counts = [1, *(rng.randrange(4) for _ in range(history_days - 2)), 2]
    rows = [
        make_fact_row("T", date_key=int(f"{start + timedelta(day):%Y%m%d}"))
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    dim_junk_df = make_df(spark, DIM_JUNK, [(md5("ATM|M1"), "ATM", "M1")])

    days = np.arange(history_days + 28)
    design_matrix = np.column_stack([np.eye(7)[days % 7], days])
    fitted = design_matrix @ np.linalg.lstsq(design_matrix[:history_days], counts)[0]
    expected = [
        ("ATM", start + timedelta(day), value)
        for day, value in enumerate(fitted.tolist())
    ]
    assert_same_rows(
        forecast_volume(make_df(spark, FACT, rows), dim_junk_df),
        expected[history_days:] if history_days >= 14 else [],
    )


def test_injected_anomalies_score_highest_with_correct_reason(spark):
    rng = random.Random(8)

    def make_account_profile(account: int) -> dict:
        return {
            "account_id": f"A{account}",
            "location": f"Town{account % 5}",
            "transaction_amount": 10 ** (1 + account % 3) * rng.uniform(0.7, 1.4),
        }

    def make_incoming_row(transaction_id: str, account: int, **overrides) -> dict:
        defaults = {
            "device_id": f"D{account}",
            "transaction_date": f"5/6/2026 {10 + account % 9}:00",
        }
        return make_bronze_row(
            transaction_id, **(make_account_profile(account) | defaults | overrides)
        )

    history = [
        make_silver_row(
            "H",
            transaction_date=datetime(2026, 4, 1, 10 + account % 9),
            **make_account_profile(account),
        )
        for account in range(20)
        for _ in range(40)
    ]
    # Except for the login attempts, each injected value is normal for other accounts.
    anomalies = [
        make_incoming_row("amount", 0, transaction_amount=1000.0),
        make_incoming_row("time", 1, transaction_date="5/6/2026 18:00"),
        make_incoming_row("place", 2, location="Town4"),
        make_incoming_row("device", 3, device_id="D7"),
        make_incoming_row("logins", 4, login_attempts=6),
    ]
    normal_rows = [
        make_incoming_row(f"T{account}-{i}", account)
        for account in range(20)
        for i in range(10)
    ]
    bronze_df = make_df(spark, BRONZE, normal_rows + anomalies)
    scores_df = score_transactions(bronze_df, make_df(spark, SILVER, history))
    top_rows = sorted(scores_df.collect(), key=lambda row: -row.anomaly_score)[
        : len(anomalies)
    ]
    assert {row.transaction_id: row.main_reason for row in top_rows} == {
        row["transaction_id"]: row["transaction_id"] for row in anomalies
    }


def test_score_increases_with_login_attempts_when_device_id_is_null(spark):
    attempts = [*[1] * 80, *[2] * 19, 5, 500]
    rows = [
        make_bronze_row(f"T{i}", login_attempts=n, device_id=None)
        for i, n in enumerate(attempts)
    ]
    scores_df = score_transactions(
        make_df(spark, BRONZE, rows), make_df(spark, SILVER, [])
    )
    scores = dict(
        collect_sorted_rows(scores_df.select("transaction_id", "anomaly_score"))
    )
    assert scores["T0"] < scores["T80"] < scores["T99"] < scores["T100"]


def test_score_ignores_duplicates_and_earlier_versions_in_history(spark):
    def compute_scores(incoming: list[dict], history: list[dict]) -> list[tuple]:
        bronze_df = make_df(spark, BRONZE, incoming)
        silver_df = make_df(spark, SILVER, history)
        return collect_sorted_rows(
            score_transactions(bronze_df, silver_df).select("anomaly_score")
        )

    anomalies = [make_bronze_row("odd", location="Far")]
    normal_rows = [make_silver_row(f"T{i}") for i in range(20)]
    earlier_versions = [
        make_silver_row("odd", location="Far", transaction_amount=i + 1.0)
        for i in range(9)
    ]
    assert_same_rows(
        compute_scores(anomalies, normal_rows * 3 + earlier_versions),
        compute_scores(anomalies, normal_rows),
    )
    assert compute_scores([], normal_rows) == []


def test_every_transaction_gets_a_finite_score(spark, awkward_data, empty_data):
    expected_sql = """
        SELECT DISTINCT transaction_id FROM bronze_transactions WHERE transaction_id NOT NULL
        UNION ALL SELECT NULL FROM bronze_transactions WHERE transaction_id IS NULL"""
    for data_dir in (awkward_data, empty_data):
        scores = transaction_anomaly_scores(spark, data_dir).toArrow()
        assert_same_rows(
            scores.select(["transaction_id"]), run_sql(data_dir, expected_sql)
        )
        assert all(0 <= score < 1000 for score in scores["anomaly_score"].to_pylist())
