"""Feature encoders fitted on training rows and applied unchanged to any rows.

Fitting returns model-sized parameters only (category levels, means and deviations); the
encoders are column expressions, so applying them is a projection with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reject_leaks(features: Sequence[str], forbidden: Sequence[str]) -> None:
    """Refuse a feature list that contains the label or a part of it."""
    bad = [c for c in features if c in set(forbidden)]
    if bad:
        raise ValueError(f"feature list includes label columns: {bad}")


@dataclass(frozen=True)
class OneHot:
    """Indicator blocks, one per column, with the largest level of each dropped.

    Unseen values give an all-zero block, like the dropped level.
    """

    columns: tuple[str, ...]
    levels: tuple[tuple[float, ...], ...]

    @property
    def width(self) -> int:
        return sum(len(lv) - 1 for lv in self.levels)

    def names(self) -> list[str]:
        return [f"{c}={_fmt(v)}" for c, lv in zip(self.columns, self.levels) for v in lv[:-1]]

    def expr(self) -> Column:
        blocks = []
        for c, lv in zip(self.columns, self.levels):
            kept = F.array(*[F.lit(float(v)) for v in lv[:-1]]) if len(lv) > 1 else F.array().cast("array<double>")
            blocks.append(F.transform(kept, _indicator(c)))
        return F.concat(*blocks) if blocks else F.array().cast("array<double>")


def _indicator(col: str):
    return lambda level: F.when(F.col(col) == level, 1.0).otherwise(0.0)


def _fmt(v: float) -> str:
    return str(int(v)) if float(v).is_integer() else str(v)


def fit_one_hot(train: DataFrame, cols: Sequence[str]) -> OneHot:
    """Levels of each column among training rows, ascending.

    One aggregation collects the sorted distinct values of every column; categorical
    columns have few levels, so the result is model-sized.
    """
    row = train.agg(*[F.array_sort(F.collect_set(F.col(c).cast("double"))).alias(c) for c in cols]).first()
    return OneHot(tuple(cols), tuple(tuple(row[c] or ()) for c in cols))


@dataclass(frozen=True)
class Standardizer:
    """z = (x - mean) / sd with training mean and sample deviation (0 when sd is 0)."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    sds: tuple[float, ...]

    def exprs(self, suffix: str = "") -> list[Column]:
        out = []
        for c, m, s in zip(self.columns, self.means, self.sds):
            z = F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s)
            out.append(z.alias(f"{c}{suffix}"))
        return out


def fit_standardizer(train: DataFrame, cols: Sequence[str]) -> Standardizer:
    row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_samp(c).alias(f"s_{c}") for c in cols]).first()
    return Standardizer(tuple(cols), tuple(row[f"m_{c}"] for c in cols), tuple(row[f"s_{c}"] or 0.0 for c in cols))


def frequency_indexer(df: DataFrame, col: str, out: str = "index"):
    """MLlib ``StringIndexer`` ordered by frequency, ties by label ascending."""
    return StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc", handleInvalid="skip").fit(df)
