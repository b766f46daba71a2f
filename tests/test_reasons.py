"""Test that risk contributions use compiled expressions and threshold ties take the left branch."""

from types import SimpleNamespace

from holdfast.models import boosting
from holdfast.runtime import create_local_dataframe


def test_risk_contributions_avoid_higher_order_functions_and_respect_thresholds(
    spark, monkeypatch, capsys
):
    rules = [
        (1, 2.0, -1.0, 3.0),
        (0, 0.0, 0.1, 0.1),
        (1, 1.0, -2.0, 4.0),
        (1, 2.0, 0.0, 1.0),
    ]
    monkeypatch.setattr(boosting, "stumps", lambda _: [*rules, (2, 0.5, 1.0, -1.0)])
    rows = [(0, [5, 1, 0]), (1, [5, 2, 0]), (2, [5, 3, 1]), (3, [5, 0, 1])]
    input_df = create_local_dataframe(
        spark, rows, "member_id bigint, features array<float>"
    ).repartition(1)
    contributions_df = boosting.top_risk_contributions(
        input_df, SimpleNamespace(), ["flat", "a", "b"], input_df, 3
    )
    contributions_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out
    assert sorted(
        (*row[:-1], round(row[-1], 9)) for row in contributions_df.collect()
    ) == [
        (0, 1, "b", 0.0, 1.0),
        (1, 1, "a", 2.0, 1.75),
        (1, 2, "b", 0.0, 1.0),
        (2, 1, "a", 3.0, 6.75),
    ]
