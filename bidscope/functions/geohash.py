"""Six-character geohash cells as pure column arithmetic.

A cell is 30 bits: 15 bits of longitude and 15 of latitude, interleaved with
longitude first, written in groups of five bits.  Working on integer grid
coordinates keeps the whole computation inside code generation; no per-row
Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash base-32 alphabet (digits and lower-case letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

_BITS = 15
_SCALE = float(1 << _BITS)


# Bit i of a byte moved to bit 2i, for every byte value: built from that rule.
_SPREAD_BYTE = [sum(((b >> i) & 1) << (2 * i) for i in range(8)) for b in range(256)]


def _spread_bits(v: Column) -> Column:
    """Move bit i of a 15-bit integer to bit 2i (a Morton spread).

    A table lookup per byte reads ``v`` only twice, so the expression stays
    small even when the optimizer copies it into a pushed-down filter.
    """
    table = F.lit(_SPREAD_BYTE)
    low = F.element_at(table, (v.bitwiseAND(255) + 1).cast("int"))
    high = F.element_at(table, (F.shiftright(v, 8) + 1).cast("int"))
    return low.cast("long").bitwiseOR(F.shiftleft(high.cast("long"), 16))


def geohash_from_grid(x: Column, y: Column) -> Column:
    """Six-character geohash from 15-bit grid indices.

    Pass column references where possible: each input is read twice.
    """
    code = F.shiftleft(_spread_bits(x), 1).bitwiseOR(_spread_bits(y))
    alphabet = F.lit(GEOHASH_ALPHABET)
    chars = [
        F.substr(alphabet, F.shiftright(code, 25 - 5 * i).bitwiseAND(31) + 1, F.lit(1))
        for i in range(6)
    ]
    return F.concat(*chars)


def with_geohash(df: DataFrame, lon: str, lat: str, out_col: str, valid: Column | None = None) -> DataFrame:
    """Add ``out_col``, the six-character cell of columns ``(lon, lat)``.

    The grid indices are materialised as columns first, so the bit
    arithmetic reads plain column values; the cell is null where ``valid``
    is false.
    """
    gridded = df.withColumns({
        "_gx": F.floor((F.col(lon) + 180.0) / 360.0 * _SCALE),
        "_gy": F.floor((F.col(lat) + 90.0) / 180.0 * _SCALE),
    })
    cell = geohash_from_grid(F.col("_gx"), F.col("_gy"))
    if valid is not None:
        cell = F.when(valid, cell)
    return gridded.withColumn(out_col, cell).drop("_gx", "_gy")
