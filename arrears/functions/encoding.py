"""Categorical levels and one-hot indicators.

Levels are fitted by one distributed job (distinct non-null values per
column); only the level list, bounded by the columns' cardinality, reaches the
driver.  Indicators are then plain column expressions, with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Refuse to expand a column with more distinct codes than this into indicators.
MAX_LEVELS = 10_000


def dummy_name(column: str, level: int) -> str:
    """Name of an indicator: the column, '#', and the level as a plain integer."""
    return f"{column}#{int(level)}"


def level_rows(frames: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Distinct non-null (column_name, level) over the given frames and columns."""
    parts = []
    for df, cols in frames:
        stacked = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("level")) for c in cols])
            ).alias("p")
        ).select("p.column_name", "p.level")
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("level").isNotNull()).distinct()


def category_levels(frames: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Level table: column_name, level, 0-based position, dummy_name.

    The window runs over the already distinct levels of one column, a group
    bounded by the column's cardinality.
    """
    lv = level_rows(frames)
    w = Window.partitionBy("column_name").orderBy("level")
    return lv.select(
        "column_name",
        "level",
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        F.concat(F.col("column_name"), F.lit("#"), F.col("level").cast("string")).alias("dummy_name"),
    )


def fit_levels(frames: list[tuple[DataFrame, list[str]]], columns: list[str]) -> dict[str, list[int]]:
    """Collect the sorted level list of each column (a bounded, small result)."""
    levels = level_rows(frames)
    # A row more than all columns may have is enough to see that there are too many.
    rows = levels.limit(MAX_LEVELS * len(columns) + 1).collect()
    out: dict[str, list[int]] = {c: [] for c in columns}
    for r in rows:
        out[r["column_name"]].append(int(r["level"]))
    for c in out:
        out[c].sort()
        if len(out[c]) > MAX_LEVELS:
            raise ValueError(f"{c} has more than {MAX_LEVELS} distinct codes; too many to one-hot encode")
    return out


def indicator(column: str, level: int) -> Column:
    """1 if the column equals the level, else 0 (also for NULL)."""
    return F.coalesce((F.col(column) == F.lit(level)).cast("int"), F.lit(0))


def one_hot_map(levels: dict[str, list[int]], columns: list[str]) -> Column:
    """A ``map<string,int>`` of every indicator, keyed 'column#level'."""
    parts: list[Column] = []
    for c in columns:
        for v in levels.get(c, []):
            parts += [F.lit(dummy_name(c, v)), indicator(c, v)]
    if not parts:
        return F.create_map().cast("map<string,int>")
    return F.create_map(*parts)


def one_hot_columns(levels: dict[str, list[int]], columns: list[str]) -> list[Column]:
    """One integer column per indicator, ordered by column then ascending level."""
    return [indicator(c, v).alias(dummy_name(c, v)) for c in columns for v in levels.get(c, [])]


def one_hot(df: DataFrame, columns: list[str], levels: dict[str, list[int]] | None = None) -> DataFrame:
    """Replace each categorical column by its indicator columns (no level dropped)."""
    if levels is None:
        levels = fit_levels([(df, columns)], columns)
    keep = [F.col(c) for c in df.columns if c not in columns]
    return df.select(*keep, *one_hot_columns(levels, columns))
