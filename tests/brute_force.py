"""A slow, direct pandas/numpy version of the building height job, for comparison in tests.

It follows the written rules one by one with plain loops and no grid or
histogram tricks: every footprint is tested against every point of its
tile and generation.
"""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pandas as pd

GROUND_PCTS = (0, 10, 20, 30, 40, 50)
ROOF_PCTS = (25, 50, 75, 90, 95, 99)
NOT_STANDING = {"Bouwvergunning verleend", "Bouw gestart", "Niet gerealiseerd pand", "Pand gesloopt"}


def load(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def rings_of(geom) -> list[np.ndarray]:
    return [np.array([[p["x"], p["y"]] for p in ring], dtype=float) for ring in geom]


def ring_signed_area_and_moments(r: np.ndarray, ox: float, oy: float):
    a2 = mx = my = 0.0
    for i in range(len(r) - 1):
        x1, y1 = r[i, 0] - ox, r[i, 1] - oy
        x2, y2 = r[i + 1, 0] - ox, r[i + 1, 1] - oy
        c = x1 * y2 - x2 * y1
        a2 += c
        mx += (x1 + x2) * c
        my += (y1 + y2) * c
    return a2, mx, my


def centroid(geom) -> tuple[float, float] | None:
    rings = rings_of(geom)
    if not rings or len(rings[0]) == 0:
        return None
    ox, oy = rings[0][0]
    a3 = mx = my = 0.0
    for k, r in enumerate(rings):
        a2, rx, ry = ring_signed_area_and_moments(r, ox, oy)
        s = (1.0 if k == 0 else -1.0) * np.sign(a2)
        a3 += 3 * s * a2
        mx += s * rx
        my += s * ry
    if a3 != 0:
        return ox + mx / a3, oy + my / a3
    tl = lx = ly = 0.0
    for r in rings:
        for i in range(len(r) - 1):
            ln = math.hypot(r[i + 1, 0] - r[i, 0], r[i + 1, 1] - r[i, 1])
            tl += ln
            lx += ln * (r[i, 0] - ox + r[i + 1, 0] - ox) / 2
            ly += ln * (r[i, 1] - oy + r[i + 1, 1] - oy) / 2
    if tl != 0:
        return ox + lx / tl, oy + ly / tl
    return ox, oy


def bbox(geom):
    pts = np.vstack(rings_of(geom))
    return pts[:, 0].min(), pts[:, 1].min(), pts[:, 0].max(), pts[:, 1].max()


def members(geom, px: np.ndarray, py: np.ndarray, radius: float | None) -> np.ndarray:
    """Inside or on the polygon (even-odd over all rings), or within radius of a vertex."""
    inside = np.zeros(len(px), dtype=bool)
    on_edge = np.zeros(len(px), dtype=bool)
    near = np.zeros(len(px), dtype=bool)
    for r in rings_of(geom):
        for i in range(len(r) - 1):
            ax, ay, bx, by = r[i, 0], r[i, 1], r[i + 1, 0], r[i + 1, 1]
            straddle = (ay > py) != (by > py)
            with np.errstate(divide="ignore", invalid="ignore"):
                xcross = (bx - ax) * (py - ay) / (by - ay) + ax
            inside ^= straddle & (px < xcross)
            cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
            on_edge |= ((cross == 0) & (px >= min(ax, bx)) & (px <= max(ax, bx))
                        & (py >= min(ay, by)) & (py <= max(ay, by)))
            if radius is not None:
                near |= (px - ax) ** 2 + (py - ay) ** 2 <= radius * radius
    return inside | on_edge | near


def nearest_rank(values: np.ndarray, p: int):
    if len(values) == 0:
        return None
    v = np.sort(values)
    r = max(1, (p * len(v) + 99) // 100)
    return float(v[r - 1])


def catalog(files: pd.DataFrame) -> pd.DataFrame:
    specs = [(0, "/data/survey3/laz/", "C_", ".LAZ"), (1, "/data/survey2/merged/", "", ".laz"),
             (1, "/data/survey2/extra/", "unit_", ".laz")]
    rows = []
    for path in files["path"]:
        for prio, d, pre, suf in specs:
            if not path.startswith(d):
                continue
            name = path[len(d):]
            m = re.fullmatch(re.escape(pre) + r"([A-Za-z0-9_]+)" + re.escape(suf), name, flags=re.IGNORECASE)
            if m:
                rows.append((path, m.group(1).lower(), prio))
    return pd.DataFrame(rows, columns=["path", "tile_id", "priority"])


def tile_rects(tiles: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, t in tiles.iterrows():
        x0, y0, x1, y1 = bbox(t["geom"])
        out.append((t["id"], str(t["unit"]).lower(), x0, y0, x1, y1))
    return pd.DataFrame(out, columns=["id", "tile_id", "xmin", "ymin", "xmax", "ymax"])


def border(survey: pd.DataFrame) -> pd.DataFrame:
    rect = tile_rects(survey)
    rect["v"] = survey["survey_version"].values
    rect["file_date"] = survey["file_date"].values
    out = {}
    for _, a in rect[rect["v"] == 3].iterrows():
        for _, b in rect[rect["v"] == 2].iterrows():
            closed = a.xmin <= b.xmax and b.xmin <= a.xmax and a.ymin <= b.ymax and b.ymin <= a.ymax
            interior = a.xmin < b.xmax and b.xmin < a.xmax and a.ymin < b.ymax and b.ymin < a.ymax
            if closed and not interior:
                out.setdefault(a.tile_id, a.file_date)
    return pd.DataFrame([(k, 2, v) for k, v in out.items()], columns=["tile_id", "survey_version", "file_date"])


def building_heights(folder: str, radius: float = 0.5, tolerance: float = 0.5) -> pd.DataFrame:
    fps = load(folder, "footprints")
    tiles = tile_rects(load(folder, "footprint_tiles"))
    survey = load(folder, "survey_tiles")
    pts = load(folder, "points")
    cat = catalog(load(folder, "point_files"))

    owner = {}
    for _, f in fps.iterrows():
        if f["geom"] is None:
            continue
        c = centroid(f["geom"])
        for _, t in tiles.iterrows():
            if t.xmin <= c[0] < t.xmax and t.ymin <= c[1] < t.ymax:
                owner[f["gid"]] = t.tile_id
                break

    b = border(survey)
    bset = set(b["tile_id"])
    sheets = survey.assign(tile_id=survey["unit"].str.lower()).sort_values("id").drop_duplicates("tile_id")
    routes = []
    for tid in set(tiles["tile_id"]):
        s = sheets[sheets["tile_id"] == tid]
        if s.empty:
            continue
        if tid in bset:
            routes.append((tid, "border_old", 2))
            routes.append((tid, "border_new", 3))
        else:
            routes.append((tid, "rest", s.iloc[0]["survey_version"]))

    p = pts.merge(cat, on="path")
    p["gen"] = np.where(p["priority"] == 0, 3, 2)
    cls = p["classification"].astype(int)
    p["role"] = np.where(cls == 2, "ground",
                         np.where(((p["gen"] == 3) & (cls == 6)) | ((p["gen"] == 2) & (cls == 1)), "roof", None))
    p = p[p["role"].notna()]

    reg = fps.copy()
    reg["building_id"] = reg["building_id"].map(lambda s: s.rjust(16, "0") if s is not None and len(s) < 16 else s)
    rows = []
    for tid, route, gen in routes:
        if gen is None or (isinstance(gen, float) and math.isnan(gen)):
            gen_pts = p.iloc[0:0]
        else:
            gen_pts = p[(p["tile_id"] == tid) & (p["gen"] == int(gen))]
        px, py, pz = gen_pts["x"].to_numpy(), gen_pts["y"].to_numpy(), gen_pts["z"].to_numpy()
        roles = gen_pts["role"].to_numpy()
        for gid, t in owner.items():
            if t != tid:
                continue
            f = fps[fps["gid"] == gid].iloc[0]
            m = members(f["geom"], px, py, radius)
            gz, rz = pz[m & (roles == "ground")], pz[m & (roles == "roof")]
            row = {"gid": gid, "route": route, "tile_id": tid, "n_ground": len(gz), "n_roof": len(rz)}
            for q in GROUND_PCTS:
                row[f"ground_p{q:02d}"] = nearest_rank(gz, q)
            for q in ROOF_PCTS:
                h = nearest_rank(rz, q)
                row[f"roof_p{q:02d}"] = h
                row[f"rmse_p{q:02d}"] = math.sqrt(np.mean((rz - h) ** 2)) if len(rz) else None
            row["roof_flat"] = (row["roof_p90"] - row["roof_p25"] <= tolerance) if len(rz) else None
            if route == "border_old":
                src = b[b["tile_id"] == tid]
            else:
                src = sheets[sheets["tile_id"] == tid]
            date = src.iloc[0]["file_date"] if not src.empty else None
            known = date is not None and not pd.isna(date)
            row["survey_date"] = date if known else None
            row["survey_version"] = int(src.iloc[0]["survey_version"]) if known else None
            row["building_id"] = reg[reg["gid"] == gid].iloc[0]["building_id"]
            rows.append(row)
    measured = pd.DataFrame(rows)
    heights_cols = [f"ground_p{q:02d}" for q in GROUND_PCTS] + [f"roof_p{q:02d}" for q in ROOF_PCTS]
    regf = reg.drop(columns=["gid"]).rename(columns={})
    enriched = measured.drop(columns=["gid"]).merge(reg, on="building_id")
    enriched["municipality"] = enriched["building_id"].str[:4]

    def build_date(y):
        return pd.Timestamp(year=int(y), month=1, day=1, tz="UTC") if y is not None and not pd.isna(y) and y > 0 else None

    enriched["build_ts"] = enriched["build_year"].map(build_date)

    def utc(t):
        t = pd.Timestamp(t)
        return t.tz_localize("UTC") if t.tzinfo is None else t.tz_convert("UTC")

    def valid(r):
        if r["build_year"] is not None and not pd.isna(r["build_year"]) and r["build_year"] == 0:
            return False
        if r["build_ts"] is not None and r["survey_date"] is not None and not pd.isna(r["survey_date"]) \
                and r["build_ts"] > utc(r["survey_date"]):
            return False
        return r["n_roof"] != 0

    enriched["height_valid"] = enriched.apply(valid, axis=1)
    complete = enriched[heights_cols].notna().all(axis=1)
    new_ok = set(enriched.loc[(enriched["route"] == "border_new") & complete, "gid"])
    keep = ((enriched["route"] == "rest") | ((enriched["route"] == "border_new") & complete)
            | ((enriched["route"] == "border_old") & ~enriched["gid"].isin(new_ok)))
    out = enriched[keep & enriched["survey_version"].notna()]
    del regf
    return out.drop(columns=["route", "build_ts"]).reset_index(drop=True)


def standing(buildings: pd.DataFrame) -> pd.DataFrame:
    years = buildings["build_year"]
    ok = (years > 0) & (years <= pd.to_datetime(buildings["survey_date"]).dt.year) & buildings["status"].notna() \
        & ~buildings["status"].isin(NOT_STANDING)
    return buildings[ok]
