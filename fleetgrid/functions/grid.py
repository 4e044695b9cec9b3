"""The forecast grid and coordinate quantisation.

The grid covers latitude 31.1-31.4 and longitude 121.3-121.8 in steps of
0.005 degrees.  Its size follows the original definition: the number of bin
edges per axis is ``int((max - min) / step)`` computed in doubles, which gives
59 latitude edges and 100 longitude edges, hence 58 x 99 cells.

A coordinate maps to a *raw* index by truncating ``(x - min) / step`` toward
zero, so a point less than one step below the minimum still lands in index 0.
Raw indexes 0..58 (latitude) and 0..99 (longitude) are kept; the last bin is
closed, so raw index 58 folds into row 57 and raw index 99 into column 98.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class GridSpec:
    """A rectangular grid of equal cells, addressed by (i, j) = (latitude, longitude) index."""

    lat_min: float = 31.1
    lat_max: float = 31.4
    lon_min: float = 121.3
    lon_max: float = 121.8
    step: float = 0.005

    @property
    def lat_edges(self) -> int:
        return int((self.lat_max - self.lat_min) / self.step)

    @property
    def lon_edges(self) -> int:
        return int((self.lon_max - self.lon_min) / self.step)

    @property
    def n_rows(self) -> int:
        """Number of latitude rows (58 for the default grid)."""
        return self.lat_edges - 1

    @property
    def n_cols(self) -> int:
        """Number of longitude columns (99 for the default grid)."""
        return self.lon_edges - 1

    @property
    def n_cells(self) -> int:
        return self.n_rows * self.n_cols

    # -- column expressions -------------------------------------------------

    def raw_i(self, lat: Column | str) -> Column:
        """Raw latitude index, truncated toward zero; null when it does not fit an int."""
        return _truncate((_col(lat) - F.lit(self.lat_min)) / F.lit(self.step))

    def raw_j(self, lon: Column | str) -> Column:
        """Raw longitude index, truncated toward zero; null when it does not fit an int."""
        return _truncate((_col(lon) - F.lit(self.lon_min)) / F.lit(self.step))

    def raw_in_grid(self, qi: Column | str, qj: Column | str) -> Column:
        """True for raw indexes that fall on the grid, closed last bin included."""
        qi, qj = _col(qi), _col(qj)
        return qi.between(0, self.n_rows) & qj.between(0, self.n_cols)

    def fold_i(self, qi: Column | str) -> Column:
        """Fold a kept raw latitude index into a row (the last bin is closed)."""
        return F.least(_col(qi), F.lit(self.n_rows - 1))

    def fold_j(self, qj: Column | str) -> Column:
        return F.least(_col(qj), F.lit(self.n_cols - 1))

    def cell_on_grid(self, i: Column | str, j: Column | str) -> Column:
        """True for a cell index pair inside 0..n_rows-1, 0..n_cols-1 (no fold)."""
        i, j = _col(i), _col(j)
        return i.between(0, self.n_rows - 1) & j.between(0, self.n_cols - 1)

    def position(self, i: Column | str, j: Column | str) -> Column:
        """Row-major position of a cell, i * n_cols + j."""
        return _col(i) * F.lit(self.n_cols) + _col(j)

    def i_of(self, pos: Column | str) -> Column:
        return (_col(pos) / F.lit(self.n_cols)).cast("int")

    def j_of(self, pos: Column | str) -> Column:
        return (_col(pos) % F.lit(self.n_cols)).cast("int")


DEFAULT_GRID = GridSpec()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _truncate(x: Column) -> Column:
    # Casting a double to int truncates toward zero; try_cast turns values that
    # do not fit (huge or NaN coordinates) into null instead of failing.
    return x.try_cast("int")


@dataclass(frozen=True)
class CellShape:
    """Row-major addressing of an n_rows x n_cols array of cells (i, j)."""

    n_rows: int
    n_cols: int

    @property
    def n_cells(self) -> int:
        return self.n_rows * self.n_cols

    def position(self, i: Column | str, j: Column | str) -> Column:
        return _col(i) * F.lit(self.n_cols) + _col(j)

    def i_of(self, pos: Column | str) -> Column:
        return (_col(pos) / F.lit(self.n_cols)).cast("int")

    def j_of(self, pos: Column | str) -> Column:
        return (_col(pos) % F.lit(self.n_cols)).cast("int")


@dataclass(frozen=True)
class EqualWidthBins:
    """n x n equal-width bins over a coordinate box, top edge included in the last bin.

    Bin k of an axis holds ``lo + k*step <= x < lo + (k+1)*step`` with
    ``step = (hi - lo) / n``; ``x == hi`` goes to bin n-1; values outside
    ``[lo, hi]`` get no bin.
    """

    lat_lo: float = 30.0
    lat_hi: float = 32.1
    lon_lo: float = 117.0
    lon_hi: float = 122.0
    n: int = 50

    @property
    def lat_step(self) -> float:
        return (self.lat_hi - self.lat_lo) / self.n

    @property
    def lon_step(self) -> float:
        return (self.lon_hi - self.lon_lo) / self.n

    def bin_lat(self, x: Column | str) -> Column:
        return _edge_bin(_col(x), self.lat_lo, self.lat_hi, self.lat_step, self.n)

    def bin_lon(self, x: Column | str) -> Column:
        return _edge_bin(_col(x), self.lon_lo, self.lon_hi, self.lon_step, self.n)

    @property
    def shape(self) -> CellShape:
        return CellShape(self.n, self.n)

    def lat_center(self, a: Column | str) -> Column:
        return F.lit(self.lat_lo) + _col(a) * F.lit(self.lat_step) + F.lit(self.lat_step / 2)

    def lon_center(self, b: Column | str) -> Column:
        return F.lit(self.lon_lo) + _col(b) * F.lit(self.lon_step) + F.lit(self.lon_step / 2)


def _edge_bin(x: Column, lo: float, hi: float, step: float, n: int) -> Column:
    # First guess by division, then correct by one against the exact edges
    # lo + k*step, so the result agrees with comparing x to each edge.
    guess = F.floor((x - F.lit(lo)) / F.lit(step)).try_cast("int")

    def edge(k: Column) -> Column:
        return F.lit(lo) + k.cast("double") * F.lit(step)

    corrected = (
        F.when(x < edge(guess), guess - 1)
        .when(x >= edge(guess + 1), guess + 1)
        .otherwise(guess)
    )
    inside = (x >= F.lit(lo)) & (x <= F.lit(hi))
    return F.when(inside, F.least(F.greatest(corrected, F.lit(0)), F.lit(n - 1)))
