"""Aggregations of the literacy measures and their additive parts.

The three published measures are a rate (mean of a 0/1 flag, in percent), an
exact mean score and a row count.  All three can be rebuilt from additive
parts -- row count, flag sum, exact decimal score sum and score count -- so the
pupil table is aggregated once at a fine grain and every coarser grain sums
those parts instead of reading pupils again.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letrado.functions.expressions import SCORE_DECIMAL, exact_mean, rate_pct, round2
from letrado.operators.filters import not_null

PART_ROWS = "_rows"
PART_HITS = "_hits"
PART_SCORE_SUM = "_score_sum"
PART_SCORE_N = "_score_n"
PART_COLUMNS = (PART_ROWS, PART_HITS, PART_SCORE_SUM, PART_SCORE_N)

RATE = "taxa_real_calculada"
MEAN_SCORE = "media_proficiencia_lp"
PUPILS = "total_alunos_avaliados"
MEASURES = (RATE, MEAN_SCORE, PUPILS)


def part_aggregates(flag: str = "in_alfabetizado", score: str = "vl_proficiencia_lp") -> list[Column]:
    """Aggregates that build the additive parts from pupil rows."""
    return [
        F.count(F.lit(1)).alias(PART_ROWS),
        F.sum(F.col(flag).cast("bigint")).alias(PART_HITS),
        F.sum(F.col(score).cast(SCORE_DECIMAL)).alias(PART_SCORE_SUM),
        F.count(F.col(score)).alias(PART_SCORE_N),
    ]


def literacy_parts(
    df: DataFrame,
    keys: Sequence[str],
    flag: str = "in_alfabetizado",
    score: str = "vl_proficiencia_lp",
    extra: Iterable[Column] = (),
) -> DataFrame:
    """Additive parts per group of ``keys``; null keys form their own groups."""
    return df.groupBy(*keys).agg(*part_aggregates(flag, score), *extra)


def summed_parts() -> list[Column]:
    """Aggregates that add parts up to a coarser grain."""
    return [F.sum(F.col(c)).alias(c) for c in PART_COLUMNS]


def measures_from_parts() -> dict[str, Column]:
    """The three published measures from additive parts."""
    return {
        RATE: rate_pct(PART_HITS, PART_ROWS),
        MEAN_SCORE: round2(exact_mean(PART_SCORE_SUM, PART_SCORE_N)),
        PUPILS: F.col(PART_ROWS).cast("bigint"),
    }


def literacy_measures(
    parts: DataFrame,
    keys: Sequence[str],
    skip_null_keys: bool = True,
    extra: Iterable[Column] = (),
) -> DataFrame:
    """Rate, exact mean score and row count per group of ``keys``, from parts.

    Groups with a null key are skipped unless ``skip_null_keys`` is False.
    """
    src = not_null(parts, keys) if skip_null_keys else parts
    agg = src.groupBy(*keys).agg(*summed_parts(), *extra)
    extra_names = [c for c in agg.columns if c not in keys and c not in PART_COLUMNS]
    return agg.withColumns(measures_from_parts()).select(*keys, *MEASURES, *extra_names)


def group_measures(df: DataFrame, keys: Sequence[str], flag: str = "in_alfabetizado", score: str = "vl_proficiencia_lp") -> DataFrame:
    """Rate, exact mean score and row count per group, straight from pupil rows."""
    parts = literacy_parts(not_null(df, keys), keys, flag, score)
    return parts.withColumns(measures_from_parts()).select(*keys, *MEASURES)


def group_spread(df: DataFrame, keys: Sequence[str], value: str, prefix_max: str, prefix_min: str, spread: str) -> DataFrame:
    """Highest and lowest ``value`` per group and their rounded difference."""
    return (
        df.groupBy(*keys)
        .agg(F.max(value).alias(prefix_max), F.min(value).alias(prefix_min))
        .withColumn(spread, round2(F.col(prefix_max) - F.col(prefix_min)))
    )


def pivot_years(df: DataFrame, keys: Sequence[str], year_col: str, value: str, years: Sequence[int], name: str = "{value}_{year}") -> DataFrame:
    """One row per group with one column per listed year (mean of that year's values).

    Written as conditional aggregates, so no extra pass is needed to find the
    pivot values, and an absent year gives a null column.
    """
    return df.groupBy(*keys).agg(
        *[
            F.avg(F.when(F.col(year_col) == F.lit(y), F.col(value))).alias(name.format(value=value, year=y))
            for y in years
        ]
    )


def members_by_group(df: DataFrame, key: str, member: str, alias: str) -> DataFrame:
    """Sorted distinct non-null members of each non-null key."""
    pairs = df.select(key, member).where(F.col(key).isNotNull()).distinct()
    return pairs.groupBy(key).agg(F.sort_array(F.collect_set(member)).alias(alias))


def flag_counts(df: DataFrame, conditions: Mapping[str, Column], total: str | None = "rows") -> DataFrame:
    """One row counting the rows meeting each named condition, plus all rows."""
    aggs = [F.count_if(cond).cast("bigint").alias(name) for name, cond in conditions.items()]
    if total:
        aggs.append(F.count(F.lit(1)).cast("bigint").alias(total))
    return df.agg(*aggs)


def nested_variance(df: DataFrame, top: str, levels: Mapping[str, str], value: str, rows: str) -> DataFrame:
    """Population variance of ``value`` per ``top`` group, split over nested groups.

    ``levels`` names each level and the column that divides the level above, outermost first;
    ``rows`` names the level of single rows.  Returns ``top``, ``nivel``, ``grupos`` and
    ``variancia``: the mean over all rows of the squared distance between the mean of the row's
    group and that of the group above, or between the row and its innermost group.  Levels add
    up to the whole variance.  Rows are read once; each level is summed up from the one below.
    """
    keys = [top, *levels.values()]
    groups = df.groupBy(*keys).agg(
        F.count(value).alias("n"), F.sum(F.col(value).cast(SCORE_DECIMAL)).alias("sum"), (F.var_pop(value) * F.count(value)).alias("apart")
    )
    split = [groups.groupBy(top).agg(F.sum("n").alias("grupos"), F.sum("apart").alias("apart")).withColumn("nivel", F.lit(rows))]
    for name in reversed(levels):
        keys = keys[:-1]
        above = groups.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"))
        means = above.select(*keys, exact_mean("sum", "n").alias("mean"))
        apart = F.col("n") * F.pow(exact_mean("sum", "n") - F.col("mean"), F.lit(2))
        split.append(groups.join(means, keys).groupBy(top).agg(F.count(F.lit(1)).alias("grupos"), F.sum(apart).alias("apart")).withColumn("nivel", F.lit(name)))
        groups = above
    parts = reduce(DataFrame.unionByName, split)
    # All rows are left over as the groups of the outermost level above.
    return parts.join(groups.select(top, "n"), top).select(top, "nivel", "grupos", (F.col("apart") / F.col("n")).alias("variancia"))
