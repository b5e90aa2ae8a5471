"""Equal-width histograms and the Population Stability Index, for many keys at once.

Input is a long table ``(key..., side, value)`` with side ``'baseline'`` or
``'current'``; a key is a feature slot, a raw column, a day, and so on.  All keys
are handled in one plan with two scans of the input: one aggregate finds each
key's baseline range (a table of one row per key, broadcast to the second scan),
and one aggregate gathers each key's bin counts of both sides into fixed-size
arrays, combined map-side, so a task emits one row per key whatever the data
size.  The PSI is an expression over those arrays: no grid join for empty bins,
no job per key, and no value reaches the driver.

Bins follow the equal-width rule: edges ``e_i = lo + i * ((hi - lo) / bins)``
with ``e_bins = hi``; a value's bin is the number of inner edges ``e_1 .. e_{bins-1}``
at or below it, so ``[e_b, e_{b+1})`` with the last bin closed.  A constant
baseline spans ``value +/- 0.5``.

Two forms of PSI are offered:

* ``raw`` -- current values outside ``[lo, hi]`` are dropped; shares are counts
  over the in-range total; a bin empty on both sides makes the PSI NaN and a bin
  empty on one side makes it +infinity (NaN wins).
* ``guarded`` -- values outside the range fall into the end bins and each share is
  floored at ``floor`` (not renormalised), so the PSI is always finite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.functions.text import is_finite

BASELINE = "baseline"
CURRENT = "current"
SHARE_FLOOR = 1e-4
INF = float("inf")


def ranges(long_df: DataFrame, keys: Sequence[str], bins: int = 10) -> DataFrame:
    """Per key: ``lo``, ``hi`` (widened by 0.5 when constant) and ``span``, their distance."""
    base = long_df.where((F.col("side") == BASELINE) & is_finite("value"))
    r = base.groupBy(*keys).agg(F.min("value").alias("vmin"), F.max("value").alias("vmax"))
    same = F.col("vmin") == F.col("vmax")
    lo = F.when(same, F.col("vmin") - 0.5).otherwise(F.col("vmin"))
    hi = F.when(same, F.col("vmax") + 0.5).otherwise(F.col("vmax"))
    return r.select(*keys, lo.alias("lo"), hi.alias("hi")).withColumn("span", F.col("hi") - F.col("lo"))


def edge(i: Column, bins: int) -> Column:
    """The ``i``-th edge; multiplied before it is divided, so that round edges stay exact."""
    return F.col("lo") + i.cast("double") * F.col("span") / F.lit(float(bins))


def bin_of(value: Column, bins: int = 10) -> Column:
    """Number of inner edges at or below the value (0 .. bins-1)."""
    hits = [(value >= edge(F.lit(i), bins)).cast("int") for i in range(1, bins)]
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    return total


def binned(long_df: DataFrame, keys: Sequence[str], bins: int = 10) -> DataFrame:
    """Finite values tagged with their key's range and their bin."""
    r = ranges(long_df, keys, bins)
    # one row per slot, column or model: broadcast, so the values themselves never shuffle on a few hot keys
    v = long_df.where(is_finite("value")).join(F.broadcast(r), list(keys) or None)
    in_range = (F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi"))
    return v.withColumn("bin", bin_of(F.col("value"), bins)).withColumn(
        "in_range", in_range
    )


def bin_grid(r: DataFrame, keys: Sequence[str], sides: Sequence[str], bins: int = 10) -> DataFrame:
    """Every (key, side, bin) with the bin's edges, so empty bins appear."""
    b = F.col("bin")
    upper = F.when(b + 1 == bins, F.col("hi")).otherwise(edge(b + 1, bins))
    return (
        r.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .withColumn("side", F.explode(F.array(*[F.lit(s) for s in sides])))
        .select(
            *keys,
            "side",
            b.cast("int").alias("bin"),
            edge(b, bins).alias("bin_lo"),
            upper.alias("bin_hi"),
        )
    )


def histograms(long_df: DataFrame, keys: Sequence[str], bins: int = 10, groups: Sequence[str] = ()) -> DataFrame:
    """Per (key, group, side, bin): ``n_all`` (out-of-range clamped) and ``n_in`` (in range).

    ``groups`` are columns set only on current rows (a month, a day): each group
    is compared with the same baseline.  The baseline's counts are repeated per
    group through a join of the per-key bin grid with the groups present, whose
    size is keys x groups x bins, never the data.
    """
    v = binned(long_df, keys, bins)
    counts = v.groupBy(*keys, *groups, "side", "bin").agg(
        F.count(F.lit(1)).alias("n_all"), F.count(F.when(F.col("in_range"), 1)).alias("n_in")
    )
    r = ranges(long_df, keys, bins)
    if not groups:
        grid = bin_grid(r, keys, [BASELINE, CURRENT], bins)
        return grid.join(counts, [*keys, "side", "bin"], "left").fillna(0, ["n_all", "n_in"])
    present = counts.where(F.col("side") == CURRENT).select(*keys, *groups).distinct()
    if not keys:
        raise ValueError("grouped histograms need at least one key column")
    grid = bin_grid(r, keys, [BASELINE, CURRENT], bins).join(present, list(keys))
    base = grid.where(F.col("side") == BASELINE).join(
        counts.where(F.col("side") == BASELINE).drop(*groups), [*keys, "side", "bin"], "left"
    )
    cur = grid.where(F.col("side") == CURRENT).join(
        counts.where(F.col("side") == CURRENT), [*keys, *groups, "side", "bin"], "left"
    )
    return base.unionByName(cur).fillna(0, ["n_all", "n_in"])


def _with_side_totals(h: DataFrame, keys: Sequence[str], n: str) -> DataFrame:
    totals = h.groupBy(*keys, "side").agg(F.sum(n).alias("side_total"))
    return h.join(totals, [*keys, "side"])


def shares(h: DataFrame, keys: Sequence[str], form: str = "raw", floor: float = SHARE_FLOOR) -> DataFrame:
    """Bin shares per side; raw uses in-range counts, guarded all counts with a floor."""
    n = "n_in" if form == "raw" else "n_all"
    s = _with_side_totals(h, keys, n)
    share = F.try_divide(F.col(n).cast("double"), F.col("side_total").cast("double"))
    if form == "guarded":
        share = F.greatest(share, F.lit(floor))
    return s.withColumn("n", F.col(n)).withColumn("share", share)



def _bin_arrays(v: DataFrame, by: Sequence[str], bins: int) -> DataFrame:
    """Per ``by``: arrays of bin counts per side, clamped (``_all``) and in range (``_in``).

    One aggregate with ``4 x bins`` conditional counters; each task combines
    its rows into one row per ``by`` value before the shuffle.
    """
    def cnt(side: str, i: int, in_range: bool) -> Column:
        cond = (F.col("side") == side) & (F.col("bin") == i)
        if in_range:
            cond = cond & F.col("in_range")
        return F.count(F.when(cond, 1))

    return v.groupBy(*by).agg(
        *[F.array(*[cnt(side, i, kind == "in") for i in range(bins)]).alias(f"{side}_{kind}")
          for side in (BASELINE, CURRENT) for kind in ("all", "in")]
    )


def psi_of_counts(b: Column, c: Column, form: str = "guarded", floor: float = SHARE_FLOOR) -> Column:
    """PSI from two arrays of bin counts (same length)."""
    tb = F.aggregate(b, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    tc = F.aggregate(c, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    if form == "guarded":
        def term(x, y):
            bs = F.greatest(x / tb, F.lit(floor))
            cs = F.greatest(y / tc, F.lit(floor))
            return (bs - cs) * F.log(bs / cs)
        total = F.aggregate(F.zip_with(b, c, term), F.lit(0.0), lambda acc, t: acc + t)
        return F.when((tb > 0) & (tc > 0), total)

    def raw_term(x, y):
        bs, cs = x / tb, y / tc
        return (
            F.when((x == 0) & (y == 0), F.lit(float("nan")))
            .when((x == 0) | (y == 0), F.lit(INF))
            .otherwise((bs - cs) * F.log(bs / cs))
        )
    terms = F.zip_with(b, c, raw_term)
    total = F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)
    any_nan = F.exists(terms, lambda t: F.isnan(t))
    return F.when((tb == 0) | (tc == 0) | any_nan, F.lit(float("nan"))).otherwise(total)


def psi_table(long_df: DataFrame, keys: Sequence[str], forms: Sequence[str] = ("guarded",), bins: int = 10,
              groups: Sequence[str] = (), floor: float = SHARE_FLOOR) -> DataFrame:
    """PSI per key (and current group) in the requested forms, from one counting pass.

    Counts per ``(key, group, side, bin)`` are gathered into fixed-size arrays of
    ``bins`` entries per key, so empty bins need no grid join and the PSI is
    an expression over two small arrays.  Columns: keys, groups, ``psi_<form>``
    per form, ``n_baseline``, ``n_current`` (clamped totals) and
    ``n_current_in`` (in-range current values).
    """
    v = binned(long_df, keys, bins)
    joined = _bin_arrays(v, [*keys, *groups], bins)
    if groups:
        # baseline rows carry null groups: hand their arrays to every group of the key
        whole = Window.partitionBy(*keys)
        is_base = F.col(groups[0]).isNull()
        for kind in ("all", "in"):
            c = f"{BASELINE}_{kind}"
            joined = joined.withColumn(c, F.first(F.when(is_base, F.col(c)), ignorenulls=True).over(whole))
        joined = joined.where(~is_base & F.col(f"{BASELINE}_all").isNotNull())
    out = []
    for form in forms:
        kind = "in" if form == "raw" else "all"
        out.append(psi_of_counts(F.col(f"{BASELINE}_{kind}"), F.col(f"{CURRENT}_{kind}"), form, floor).alias(f"psi_{form}"))

    def total(a):
        return F.aggregate(F.col(a), F.lit(0).cast("bigint"), lambda acc, x: acc + x)

    return joined.select(
        *keys, *groups, *out, total(f"{BASELINE}_all").alias("n_baseline"),
        total(f"{CURRENT}_all").alias("n_current"), total(f"{CURRENT}_in").alias("n_current_in"),
    )


def psi_by_key(long_df: DataFrame, keys: Sequence[str], form: str = "guarded", bins: int = 10,
               groups: Sequence[str] = ()) -> DataFrame:
    """PSI per key (and per current group) in one plan; see the module notes for the two forms.

    ``n_current`` counts the current values the form uses: in range for raw, all for guarded.
    """
    t = psi_table(long_df, keys, (form,), bins, groups)
    n_cur = "n_current_in" if form == "raw" else "n_current"
    return t.select(*keys, *groups, F.col(f"psi_{form}").alias("psi"), "n_baseline", F.col(n_cur).alias("n_current"))


def psi_both_forms(long_df: DataFrame, keys: Sequence[str], bins: int = 10) -> DataFrame:
    """Raw and guarded PSI per key from one histogram pass."""
    return psi_table(long_df, keys, ("raw", "guarded"), bins).select(*keys, "psi_raw", "psi_guarded")


def level_psi(long_df: DataFrame, keys: Sequence[str], floor: float = SHARE_FLOOR) -> DataFrame:
    """PSI over categorical level shares: ``(key..., side, level)`` rows, null a level.

    Levels are those seen on either side; shares are floored at ``floor``.
    """
    counts = long_df.groupBy(*keys, "side", "level").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(*keys, "side").agg(F.sum("n").alias("side_total"))
    s = counts.join(totals, [*keys, "side"]).withColumn("share", F.col("n") / F.col("side_total"))
    pair = s.groupBy(*keys, "level").agg(
        F.max(F.when(F.col("side") == BASELINE, F.col("share"))).alias("b"),
        F.max(F.when(F.col("side") == CURRENT, F.col("share"))).alias("c"),
    )
    b = F.greatest(F.coalesce(F.col("b"), F.lit(0.0)), F.lit(floor))
    c = F.greatest(F.coalesce(F.col("c"), F.lit(0.0)), F.lit(floor))
    return pair.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_levels"), F.sum((b - c) * F.log(b / c)).alias("psi")
    )


def retrain_decision(psi: Column, threshold: float = 0.2) -> Column:
    """Strictly above the threshold; NaN and null never retrain, +infinity does."""
    return F.coalesce(F.when(~F.isnan(psi), psi > F.lit(threshold)), F.lit(False))


def histogram_on_given_edges(df: DataFrame, value: str, edges: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Counts per bin for explicit, increasing edges ``e_0 < ... < e_k``.

    Bins are ``[e_i, e_{i+1})`` with the last one closed; values outside
    ``[e_0, e_k]`` and non-finite values are not counted.  Every bin appears,
    empty ones with 0.  Columns: ``by..., bin, lo, hi, n``.
    """
    e = [float(x) for x in edges]
    if len(e) < 2 or any(b <= a for a, b in zip(e, e[1:])):
        raise ValueError("edges must be at least two increasing numbers")
    x = F.col(value)
    inner = [(x >= F.lit(v)).cast("int") for v in e[1:-1]]
    b = F.lit(0)
    for t in inner:
        b = b + t
    inside = is_finite(value) & (x >= F.lit(e[0])) & (x <= F.lit(e[-1]))
    counts = df.where(inside).groupBy(*by, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    bins = F.array(*[F.struct(F.lit(i).alias("bin"), F.lit(e[i]).alias("lo"), F.lit(e[i + 1]).alias("hi"))
                     for i in range(len(e) - 1)])
    keys = df.select(*by).distinct() if by else df.sparkSession.range(1).select()
    grid = keys.select(*by, F.inline(bins))
    return grid.join(counts, [*by, "bin"], "left").fillna(0, ["n"]).select(*by, "bin", "lo", "hi", F.col("n").cast("bigint"))


def quantile_edges(long_df: DataFrame, keys: Sequence[str], bins: int = 10, accuracy: int = 10_000) -> DataFrame:
    """Per key: distinct inner edges at the baseline's 1/bins .. (bins-1)/bins quantiles.

    ``percentile_approx`` merges sketches map-side; with accuracy ``a`` each
    edge is within ``n / a`` ranks of the exact quantile.  Repeated quantiles
    (a slot with few distinct values) collapse into one edge.
    """
    qs = [i / bins for i in range(1, bins)]
    base = long_df.where((F.col("side") == BASELINE) & is_finite("value"))
    q = base.groupBy(*keys).agg(F.percentile_approx("value", qs, accuracy).alias("q"))
    return q.select(*keys, F.array_sort(F.array_distinct("q")).alias("edges"))


def psi_on_edges(long_df: DataFrame, edges: DataFrame, keys: Sequence[str], bins: int = 10,
                 floor: float = SHARE_FLOOR) -> DataFrame:
    """Guarded PSI per key with per-key inner edges (at most ``bins - 1`` of them).

    A value's bin is the number of edges at or below it; missing edges are
    padded with +infinity so the comparison stays plain generated code.
    """
    e = F.col("edges")
    hits = [(F.col("value") >= F.coalesce(F.try_element_at(e, F.lit(i + 1)), F.lit(INF))).cast("int")
            for i in range(bins - 1)]
    b = hits[0]
    for h in hits[1:]:
        b = b + h
    v = long_df.where(is_finite("value")).join(F.broadcast(edges), list(keys)).withColumn("bin", b).withColumn(
        "in_range", F.lit(True)
    )
    # the edges travel with the counts, so one evaluation of them serves both
    arr = _bin_arrays(v, [*keys, "edges"], bins)
    psi = psi_of_counts(F.col(f"{BASELINE}_all"), F.col(f"{CURRENT}_all"), "guarded", floor)
    return arr.select(*keys, (F.size("edges") + 1).cast("int").alias("n_bins"), psi.alias("psi"))
