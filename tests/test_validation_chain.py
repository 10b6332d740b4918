"""Zonal statistics of the sampled buildings against a direct numpy computation."""

from __future__ import annotations

import math
import re

import numpy as np

from roofline.plans import jobs

from . import brute_force as bf

REF = (0, 10, 25, 50, 75, 90, 95, 99)
NODATA = np.float32(-3.4028235e38)


def raster_cells(folder: str) -> dict[tuple[str, int], np.ndarray]:
    blocks = bf.load(folder, "raster_blocks")
    out: dict[tuple[str, int], list] = {}
    for _, b in blocks.iterrows():
        m3 = re.fullmatch(r"/data/raster/gen3/r_([A-Za-z0-9_]+)\.tif", b["path"])
        m2 = re.fullmatch(r"/data/raster/gen2/r([A-Za-z0-9_]+)\.tif", b["path"])
        if not (m3 or m2):
            continue
        key = ((m3 or m2).group(1).lower(), 3 if m3 else 2)
        vals = np.asarray(b["cells"], dtype=np.float32)
        i = np.arange(len(vals))
        x = b["x0"] + (i % b["n_cols"] + 0.5) * b["cell_size"]
        y = b["y0"] - (i // b["n_cols"] + 0.5) * b["cell_size"]
        keep = ~np.isnan(vals) & (vals != NODATA)
        out.setdefault(key, []).append(np.column_stack([x[keep], y[keep], vals[keep].astype(np.float64)]))
    return {k: np.vstack(v) for k, v in out.items()}


def test_zonal_percentiles_match_numpy(spark):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r["gid"]: r for r in jobs.zonal_percentiles(spark, folder).collect()}
    assert got, "the sample should meet at least one raster"
    cells = raster_cells(folder)
    fps = bf.load(folder, "footprints").set_index("gid")
    buildings = {r["gid"]: r for r in jobs.building_heights(spark, folder).select(
        "gid", "tile_id", "survey_version").collect()}
    for gid, row in got.items():
        b = buildings[gid]
        c = cells[(b["tile_id"], b["survey_version"])]
        inside = bf.members(fps.loc[gid, "geom"], c[:, 0], c[:, 1], None)
        vals = c[inside, 2]
        assert row["n_cells"] == len(vals)
        for p in REF:
            want = float(np.quantile(vals, p / 100)) if len(vals) else None
            have = row[f"ref_p{p:02d}"]
            assert (have is None and want is None) or math.isclose(have, want, rel_tol=1e-9, abs_tol=1e-9), (gid, p)


def test_approx_percentiles_within_rank_bound_on_tables(spark, sf_small):
    from roofline.operators import heights as H
    from roofline.plans.heights import plan_building_heights

    run = plan_building_heights(spark, sf_small)
    try:
        pairs = run.pairs.toPandas()
        approx = H.approx_height_stats(run.pairs).toPandas()
    finally:
        run.release()
    groups = {k: g for k, g in pairs.groupby(["gid", "route", "role"])}
    checked = 0
    for _, row in approx.iterrows():
        for role, pcts in (("ground", H.GROUND_PCTS), ("roof", H.ROOF_PCTS)):
            g = groups.get((row["gid"], row["route"], role))
            vals = np.sort(g["z"].to_numpy()) if g is not None else np.array([])
            n = len(vals)
            assert row[f"n_{role}"] == n
            for p in pcts:
                v = row[f"{role}_p{p:02d}"]
                if n == 0:
                    assert v is None or (isinstance(v, float) and math.isnan(v))
                    continue
                target = max(1, math.ceil(p * n / 100))
                ranks = np.nonzero(vals == v)[0] + 1
                assert len(ranks) and min(abs(ranks - target)) <= max(1, 0.01 * n), (row["gid"], role, p)
                checked += 1
    assert checked > 0
