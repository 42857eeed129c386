"""The label model scores every profile and beats chance on held-out profiles."""

from __future__ import annotations

from pyspark.sql import functions as F

from spendtrail import tables
from spendtrail.operators.label_model import fit_label_model, score_profiles


def test_scores_every_profile_and_generalizes(spark, small_dir):
    profiles = tables.user_profiles(spark, small_dir)
    fitted = fit_label_model(profiles)
    assert fitted.holdout_auc is not None and fitted.holdout_auc > 0.6
    scored = score_profiles(fitted, profiles)
    assert scored.count() == profiles.count()
    bounds = scored.agg(F.min("score"), F.max("score"), F.sum(F.col("score").isNull().cast("int"))).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0 and bounds[2] == 0


def test_handles_odd_rows(spark, odd_dir):
    profiles = tables.user_profiles(spark, odd_dir)
    scored = score_profiles(fit_label_model(profiles), profiles)
    assert scored.count() == profiles.count()
