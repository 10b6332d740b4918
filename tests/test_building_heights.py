"""The building table against a direct, loop-by-loop version of the same rules."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from roofline.plans.jobs import building_heights

from . import brute_force as bf

COMPARED = (["gid", "building_id", "municipality", "tile_id", "survey_version", "n_ground", "n_roof",
             "roof_flat", "height_valid"]
            + [f"ground_p{p:02d}" for p in bf.GROUND_PCTS] + [f"roof_p{p:02d}" for p in bf.ROOF_PCTS]
            + [f"rmse_p{p:02d}" for p in bf.ROOF_PCTS])


def _same(a, b) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA:
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA
    if isinstance(a, float) or isinstance(b, float):
        return b is not None and not pd.isna(b) and math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_matches_brute_force(spark, folder, request):
    path = request.getfixturevalue(folder)
    got = building_heights(spark, path).toPandas().sort_values("gid").reset_index(drop=True)
    want = bf.building_heights(path).sort_values("gid").reset_index(drop=True)
    assert list(got["gid"]) == list(want["gid"])
    assert got["gid"].is_unique
    for col in COMPARED:
        for g, a, b in zip(got["gid"], got[col], want[col]):
            assert _same(a, b), (col, g, a, b)
    got_dates = pd.to_datetime(got["survey_date"], utc=True)
    want_dates = pd.to_datetime(want["survey_date"], utc=True)
    assert list(got_dates) == list(want_dates)
