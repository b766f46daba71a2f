"""Test that a campaign with a large member count trains its two models sequentially."""

from threading import Event

import pytest

from holdfast.models import training
from holdfast.plans import campaigns


def test_large_campaign_trains_models_sequentially(
    spark, awkward_data, tmp_path, monkeypatch
):
    active_fits, overlap_detected = [], Event()

    def fake_fit(*args, activity=None):
        (activity or args[-1])()
        active_fits.append(True)
        if len(active_fits) > 1:
            overlap_detected.set()
        overlap_detected.wait(0.5)
        active_fits.pop()
        raise training.SingleClassError

    monkeypatch.setattr(training, "MEMBERS_FITTED_AT_ONCE", 1)
    monkeypatch.setattr(campaigns, "validation_scores", fake_fit)
    monkeypatch.setattr(campaigns.Experiment, "run", fake_fit)
    with pytest.raises(training.SingleClassError):
        campaigns.outreach_campaign_plan(spark, awkward_data, str(tmp_path))
    assert not overlap_detected.is_set()
