"""Polygons as well-known binary (WKB), for registers and snapshots exchanged with GIS tools.

Little-endian WKB polygons (type 3): byte order, geometry type, ring
count, then per ring its point count and x/y doubles. Encoding and decoding
are Arrow-batched pandas UDFs; both are per-row helpers with no state.
"""

from __future__ import annotations

import struct

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

POLYGON_DDL = "array<array<struct<x:double,y:double>>>"


def polygon_to_wkb(rings) -> bytes | None:
    if rings is None:
        return None
    parts = [struct.pack("<BII", 1, 3, len(rings))]
    for ring in rings:
        parts.append(struct.pack("<I", len(ring)))
        for p in ring:
            x, y = (p["x"], p["y"]) if isinstance(p, dict) else (p[0], p[1])
            parts.append(struct.pack("<dd", x, y))
    return b"".join(parts)


def wkb_to_polygon(data: bytes | None):
    """Decode a WKB or EWKB polygon (either byte order, optional SRID); other types give None."""
    if data is None:
        return None
    data = bytes(data)
    order = "<" if data[0] == 1 else ">"
    (gtype,) = struct.unpack_from(order + "I", data, 1)
    pos = 5
    if gtype & 0x20000000:
        pos += 4
    if gtype & 0xFFFF != 3 or gtype & 0xC0000000:
        return None
    (nrings,) = struct.unpack_from(order + "I", data, pos)
    pos += 4
    rings = []
    for _ in range(nrings):
        (npts,) = struct.unpack_from(order + "I", data, pos)
        pos += 4
        coords = struct.unpack_from(order + "d" * (2 * npts), data, pos)
        pos += 16 * npts
        rings.append([{"x": coords[2 * i], "y": coords[2 * i + 1]} for i in range(npts)])
    return rings


def to_wkb(geom: Column | str = "geom") -> Column:
    """WKB bytes of a polygon column."""

    @F.pandas_udf("binary")
    def encode(geoms: pd.Series) -> pd.Series:
        return pd.Series([polygon_to_wkb(g) for g in geoms])

    return encode(F.col(geom) if isinstance(geom, str) else geom)


def from_wkb(blob: Column | str) -> Column:
    """Polygon column from WKB or EWKB bytes (non-polygons become NULL)."""

    @F.pandas_udf(POLYGON_DDL)
    def decode(blobs: pd.Series) -> pd.Series:
        return pd.Series([wkb_to_polygon(b) for b in blobs])

    return decode(F.col(blob) if isinstance(blob, str) else blob)
