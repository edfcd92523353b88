"""Expression helpers: windows, week labels, exact rounding, quantiles.

All helpers build JVM-side Column expressions, so plans stay inside
whole-stage code generation; nothing here evaluates rows in Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_date(as_of) -> date:
    if isinstance(as_of, datetime):
        return as_of.date()
    if isinstance(as_of, date):
        return as_of
    return date.fromisoformat(str(as_of)[:10])


def cutoff_ts(as_of, days: int) -> Column:
    """00:00 UTC of ``as_of`` minus ``days`` as a timestamp.

    Windows have no upper bound: later and future-dated rows count. ``as_of``
    is normally a date literal (the cutoff folds to a constant and reaches the
    Parquet scan); it may also be a date column, when each row carries its own
    analysis date.
    """
    if isinstance(as_of, Column):
        return F.to_timestamp(F.date_sub(as_of, int(days)))
    start = _as_date(as_of) - timedelta(days=int(days))
    return F.lit(datetime(start.year, start.month, start.day, tzinfo=timezone.utc))


def week_label(c: Column) -> Column:
    """'YYYY-WW' with Monday-based weeks numbered from 00, as strftime's %W.

    Days before the year's first Monday are week 00 and a week that spans
    New Year carries two labels. These are not ISO weeks.
    """
    week = F.floor((F.dayofyear(c) + F.lit(6) - F.weekday(c)) / F.lit(7)).cast("int")
    return F.format_string("%04d-%02d", F.year(c), week)


def month_label(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM")


def secs_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.when(micros >= 0, F.floor(micros / F.lit(1_000_000))).otherwise(
        -F.floor(-micros / F.lit(1_000_000))).cast("long")


def ratio_round(num: Column, den: Column, digits: int) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals, exactly.

    ``num`` and ``den`` are integer columns and ``den`` is positive; the
    rounding is done in integer arithmetic so no binary fraction can push a
    tie the wrong way. NULL when ``den`` is 0 or NULL.
    """
    scale = 10 ** digits
    n = num.cast("long")
    d = den.cast("long")
    units = F.floor((F.abs(n) * F.lit(2 * scale) + d) / (d * F.lit(2))).cast("long")
    value = F.signum(n) * units / F.lit(float(scale))
    return F.when(d > 0, value.cast("double"))


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only; other characters are left as they are."""
    return F.translate(c, _UPPER, _LOWER)


def title_case(c: Column) -> Column:
    """Upper-case each letter that follows a non-letter or the start; lower the rest."""
    chars = F.split(c, "")
    return F.when(c == F.lit(""), F.lit("")).otherwise(F.array_join(
        F.transform(chars, lambda ch, i: F.when(
            (i == 0) | ~F.element_at(chars, i).rlike("^\\p{L}$"), F.upper(ch)
        ).otherwise(F.lower(ch))), ""))


def spine(repositories: DataFrame, per_repo: DataFrame, defaults: dict) -> DataFrame:
    """One row per repository: left join a per-repository result and fill defaults."""
    base = repositories.select("repo_id")
    joined = base.join(per_repo, "repo_id", "left")
    cols = [F.col("repo_id")]
    for name in per_repo.columns:
        if name == "repo_id":
            continue
        if name in defaults and defaults[name] is not None:
            cols.append(F.coalesce(F.col(name), F.lit(defaults[name])).alias(name))
        else:
            cols.append(F.col(name))
    return joined.select(*cols)


def _interpolate(name: str, frac: Fraction, a: Column, b: Column, r: Column, midpoint: bool) -> Column:
    den = frac.denominator
    if midpoint and frac == Fraction(1, 2):
        interp = F.when(r == 0, a).otherwise((a + b) / F.lit(2.0))
    else:
        interp = F.when(r == 0, a).otherwise(a + (r / F.lit(float(den))) * (b - a))
    return interp.cast("double").alias(name)


def _targets(n: Column, frac: Fraction) -> tuple[Column, Column]:
    """Rank ``floor(p * (n - 1))`` and the remainder ``p * (n - 1) - rank`` scaled by the denominator."""
    pos = (n - 1) * F.lit(frac.numerator)
    return F.floor(pos / F.lit(frac.denominator)).cast("long"), F.pmod(pos, F.lit(frac.denominator))


def exact_quantiles(values: DataFrame, keys: Sequence[str], value: str,
                    probs: dict[str, float], count_name: str = "n",
                    midpoint_for_half: bool = False) -> DataFrame:
    """Exact linearly interpolated quantiles per group.

    Values are first counted per (group, value) with map-side combining, then
    a running count ordered by value locates ranks ``floor(p * (n - 1))`` and
    the next one; fractions come from exact rationals. A group's distinct
    values are ranked in one task, so values should be rounded.
    ``midpoint_for_half`` returns ``(a + b) / 2`` for p = 0.5.
    """
    keys = list(keys)
    counted = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys))) \
        .withColumn("_hi", F.sum("_c").over(running)).withColumn("_lo", F.col("_hi") - F.col("_c"))
    aggs, post = [F.first("_n").alias(count_name)], []
    for name, p in probs.items():
        frac = Fraction(str(p))
        idx, rem = _targets(F.col("_n"), frac)

        def at(rank):
            return (F.col("_lo") <= rank) & (rank < F.col("_hi"))

        aggs += [F.max(F.when(at(idx), F.col(value))).alias(f"_{name}_a"),
                 F.max(F.when(at(idx + 1), F.col(value))).alias(f"_{name}_b"),
                 F.max(rem).alias(f"_{name}_r")]
        post.append(_interpolate(name, frac, F.col(f"_{name}_a"), F.col(f"_{name}_b"), F.col(f"_{name}_r"),
                                 midpoint_for_half))
    return ranked.groupBy(*keys).agg(*aggs).select(*keys, count_name, *post)


def histogram(values: DataFrame, key: str, value: str, bins: int, count_name: str) -> DataFrame:
    """Equal-width histogram per group over the group's own minimum and maximum.

    Bin ``floor((v - lo) / width) + 1`` capped at ``bins``; all values fall in
    bin 1 when the group's values are all equal. Values are counted per
    distinct value first, and the per-group bounds are joined back as a
    one-row-per-group table.
    """
    counted = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    bounds = counted.groupBy(key).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    binned = counted.join(bounds, key).select(
        key, "_c", "_lo", width.alias("_w"),
        F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
            F.least(F.floor((F.col(value) - F.col("_lo")) / width).cast("int") + 1, F.lit(bins))
        ).alias("bin"))
    return binned.groupBy(key, "bin").agg(
        (F.first("_lo") + (F.col("bin") - 1) * F.first("_w")).alias("bin_start"),
        (F.first("_lo") + F.col("bin") * F.first("_w")).alias("bin_end"),
        F.sum("_c").alias(count_name),
    ).select(key, F.col("bin").cast("int"), F.col("bin_start").cast("double"),
             F.col("bin_end").cast("double"), count_name)
