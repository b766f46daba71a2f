"""Test jobs on a small synthetic dataset against hand-computed results."""

from datetime import date, timedelta

import pytest

from holdfast.plans import datasets, evaluation, exploration, features
from tests.awkward import START
from tests.support import write_rows

DAY = 86_400


def day(offset):
    return START + timedelta(days=offset)


@pytest.fixture(scope="module")
def rows_of_job(spark, tmp_path_factory):
    """Return a function that runs a job on the sample tables and collects its rows as a set.

    Member 1 churns after a diagnosis on day 2, member 2 is retained, and member 3 has no activity.
    """
    data_dir = tmp_path_factory.mktemp("hand_worked")
    visits = [(1, "u", "Insulin", None, day(n)) for n in (0, 2, 9, 10)]
    visits.append((2, "u", "Diet", "", None))
    claims = [(1, "E11.9", date(2025, 6, 4))] * 2 + [(2, "I10", date(2025, 7, 28))]
    tables = {
        "web_visits": (visits, [(7, "u", "Diet", "", day(n)) for n in (0, 1)]),
        "app_usage": ([(2, "session", day(n)) for n in (50, 55)], []),
        "claims": (claims, []),
        "churn_labels": (
            [
                (1, date(2025, 7, 1), 1, 0),
                (2, None, 0, 1),
                (3, date(2025, 7, 30), 0, 0),
            ],
            [(3, None, 0, 0)],
        ),
    }
    for table_name, (train_rows, holdout_rows) in tables.items():
        write_rows(data_dir, table_name, train_rows)
        write_rows(data_dir, table_name, holdout_rows, "test_")
    scored_rows = [(1, 0.9, 1, 0), (2, 0.5, 0, 1), (3, 0.5, 1, 1), (4, 0.1, 0, 0)]
    write_rows(data_dir, "scored_members", [(*row, None) for row in scored_rows])
    return lambda job: {
        tuple(r.values()) for r in job(spark, str(data_dir)).toArrow().to_pylist()
    }


def assert_close(rows, expected):
    assert sorted(rows) == [pytest.approx(row) for row in expected]


def test_tenure_and_recency(rows_of_job):
    assert rows_of_job(features.member_tenure_recency) == {
        (1, 27, 54, 46, None),
        (2, None, None, None, 1),
        (3, -2, None, None, None),
    }


def test_visits_around_diagnosis(rows_of_job):
    rows = rows_of_job(exploration.visits_around_diagnosis)
    assert rows == {("E11.9", 1, 1, 1, 1), ("I10", 1, 0, 0, 0)}


def test_imputed_gaps(rows_of_job):
    expected = [(3, 10 * DAY / 3, True, 5 * DAY, True), (7, DAY, False, 5 * DAY, True)]
    assert_close(rows_of_job(features.imputed_gap_features), expected)


def test_feature_screening(rows_of_job):
    expected = [
        ("icd_code", "E11.9", 1, 2, 0, 1, 1),
        ("icd_code", "I10", 1, 0, 0.5, -0.5, 0.25),
        ("page", "Diet", 1, 0, 0.5, -0.5, 0.25),
        ("page", "Insulin", 1, 4, 0, 1, 1),
    ]
    assert_close(rows_of_job(exploration.feature_screening), expected)


def test_feature_drift(rows_of_job):
    expected = [
        ("title_count", 5 / 3, 1, 1 / 3),
        ("title_nunique", 2 / 3, 1 / 2, 1 / 6),
        ("usage_gap_max", 5 * DAY / 3, 0, 1 / 3),
        ("usage_gap_median", 5 * DAY / 3, 0, 1 / 3),
        ("visits_gap_max", 7 * DAY / 3, DAY / 2, 1 / 3),
        ("visits_gap_median", 2 * DAY / 3, DAY / 2, 1 / 3),
    ]
    assert_close(rows_of_job(exploration.holdout_feature_drift), expected)


def test_risk_deciles(rows_of_job):
    assert rows_of_job(evaluation.risk_decile_report) == {
        (1, 1, 1, 0.9, 1, 2, 0.5, 1, None),
        (3, 1, 0, 0.5, 0, 0, 0.5, None, 0),
        (6, 1, 1, 0.5, 1, 2, 1, None, 1),
        (8, 1, 0, 0.1, 0, 0, 1, 0, None),
    }


def test_quality_audit(rows_of_job):
    assert {row for row in rows_of_job(datasets.dataset_quality_audit) if row[-1]} == {
        ("web_visits", "null_description", 5, 4),
        ("web_visits", "null_event_time", 5, 1),
        ("claims", "repeated_row", 3, 1),
        ("claims", "outside_window", 3, 1),
        ("churn_labels", "null_signup_date", 3, 1),
        ("churn_labels", "no_activity", 3, 1),
        ("churn_labels", "in_both_datasets", 3, 1),
        ("test_web_visits", "no_label", 2, 2),
        ("test_churn_labels", "null_signup_date", 1, 1),
        ("test_churn_labels", "no_activity", 1, 1),
        ("test_churn_labels", "in_both_datasets", 1, 1),
    }
