"""Near-duplicate matching of distinct values by edit distance, without cross joins.

Candidate pairs come from equi-joins on blocking keys that cannot miss a pair within
edit distance k, and every candidate is then verified with Spark's ``levenshtein``:

* Long values are cut into k + 1 segments (positions fixed by the length).
  k edits leave at least one segment intact, shifted by at most k positions, so a
  probe string emits, for every length within k of its own, every substring that could
  be such a segment: at most (2k + 1)^2 (k + 1) keys per value, whatever its length.
* Short values, of at most k characters, have no k + 1 segments. All strings reachable by
  deleting up to k characters are their keys. Where one edit is allowed, values of up to
  ``VARIANT_CHARS`` characters count as short: names that merely share a first or last
  name then have no key in common.

Work grows with the number of distinct values and true matches, never with the
square of a group. A blocking key shared by very many values (same-length names with a
common ending, or the empty deletion variant every short value has) would still make one
task verify a quadratic number of candidates; such keys are cut into a grid of parts,
see :func:`spread_join`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outlierlab.functions.text import initials, is_multi_part
from outlierlab.operators.lineage import checkpointed


#: Values up to this length are matched by deletion variants when one edit is allowed.
#: Longer ones would have too many.
VARIANT_CHARS = 64


def _segments(df: DataFrame, norm: str, k: int, short: int) -> DataFrame:
    """Index side: the k + 1 segments of every value longer than ``short`` >= k."""
    L = F.length(norm)
    out = df.filter(L > short).withColumn("__i", F.explode(F.sequence(F.lit(0), F.lit(k))))
    start = F.floor(F.col("__i") * L / (k + 1))
    end = F.floor((F.col("__i") + 1) * L / (k + 1))
    return out.select("*", L.alias("__len"), F.substring(F.col(norm), start + 1, end - start).alias("__seg"))


def _probes(df: DataFrame, norm: str, k: int, short: int) -> DataFrame:
    """Probe side: every substring of a value that could be segment i of a value of
    length L' (|L' - len| <= k, L' > short), starting within k positions of where that
    segment starts."""
    L = F.length(norm)
    out = df.filter(L + k > short)
    out = out.withColumn("__len", F.explode(F.sequence(F.greatest(F.lit(short + 1), L - k), L + k)))
    out = out.withColumn("__i", F.explode(F.sequence(F.lit(0), F.lit(k))))
    out = out.withColumn("__d", F.explode(F.sequence(F.lit(-k), F.lit(k))))
    start = F.floor(F.col("__i") * F.col("__len") / (k + 1))
    seg_len = F.floor((F.col("__i") + 1) * F.col("__len") / (k + 1)) - start
    q = start + F.col("__d")
    out = out.filter((q >= 0) & (q + seg_len <= L))
    return out.select("*", F.substring(F.col(norm), q + 1, seg_len).alias("__seg")).drop("__d")


def _deletion_variants(df: DataFrame, norm: str, k: int) -> DataFrame:
    """All strings reachable by deleting up to k characters (for short values only)."""

    def shorter(text: Column) -> Column:
        cut = lambda at: F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text)))
        return F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), cut)).otherwise(F.array(text))

    variants = F.array(norm)
    for _ in range(k):
        variants = F.array_distinct(F.concat(variants, F.flatten(F.transform(variants, shorter))))
    return df.withColumn("__var", F.explode(variants))


# Side of the grid cell a blocking key is cut into: one task verifies at most
# GRID_SIDE * GRID_SIDE candidate pairs of a key.
GRID_SIDE = 2000


def spread_join(left: DataFrame, right: DataFrame, keys: list[str], side: int | None = None) -> DataFrame:
    """Inner equi-join on ``keys`` where a key matching more than ``side**2`` row pairs is
    spread over tasks: its left rows are cut into ``a = ceil(n_left / side)`` parts and
    its right rows into ``b = ceil(n_right / side)`` parts by a hash of the row, each
    left row is copied to the ``b`` right parts and each right row to the ``a`` left
    parts, and part (i, j) is joined on its own. Every pair of rows still meets exactly
    once, and no task pairs more than ``side**2`` rows of one key. Other keys join as
    usual. The parts are a deterministic function of the row, so a retried task sees
    the same rows."""
    side = side or GRID_SIDE
    # Rows per key on each side, in one aggregate over the keys of both sides.
    tagged = left.select(*keys, F.lit(True).alias("__left")).unionByName(
        right.select(*keys, F.lit(False).alias("__left"))
    )
    counts = tagged.groupBy(*keys).agg(
        F.count_if(F.col("__left")).alias("__nl"), F.count_if(~F.col("__left")).alias("__nr")
    )
    grid = counts.filter(F.col("__nl") * F.col("__nr") > side * side).select(
        *keys,
        F.ceil(F.col("__nl") / side).cast("int").alias("__ga"),
        F.ceil(F.col("__nr") / side).cast("int").alias("__gb"),
    )

    def lay(df: DataFrame, own: str, other: str, own_out: str, other_out: str) -> DataFrame:
        cols = df.columns
        # Map columns cannot be hashed; rows equal in the rest simply share a part.
        hashed = [f.name for f in df.schema.fields if not isinstance(f.dataType, T.MapType)]
        g = df.join(grid, keys, "left")
        part = F.when(F.col(own).isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(*hashed), F.col(own)))
        copies = F.when(F.col(other).isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col(other) - 1))
        return g.select(*cols, part.cast("int").alias(own_out), F.explode(copies).alias(other_out))

    lg = lay(left, "__ga", "__gb", "__pa", "__pb")
    rg = lay(right, "__gb", "__ga", "__pb", "__pa")
    return lg.join(rg, [*keys, "__pa", "__pb"]).drop("__pa", "__pb")


def similarity_join(left: DataFrame, lkey: str, right: DataFrame, rkey: str, k: int) -> DataFrame:
    """Pairs of rows whose keys lie within edit distance ``k`` (unit costs, in characters).

    ``left`` and ``right`` should hold distinct values; every column of both is kept,
    right columns prefixed ``r_``. Adds ``distance``. No pair is missed.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    lcols, rcols = left.columns, right.columns
    L = left.select(*[F.col(c).alias(f"l_{c}") for c in lcols]).withColumn("__ln", F.col(f"l_{lkey}"))
    R = right.select(*[F.col(c).alias(f"r_{c}") for c in rcols]).withColumn("__rn", F.col(f"r_{rkey}"))
    out_cols = [*[f"l_{c}" for c in lcols], *[f"r_{c}" for c in rcols]]
    if k == 0:
        cand = spread_join(L.withColumn("__key", F.col("__ln")), R.withColumn("__key", F.col("__rn")), ["__key"])
        cand = cand.select(*out_cols, "__ln", "__rn")
    else:
        # One join for both kinds of blocking key: (0, length, segment number, segment)
        # for long values, (1, 0, 0, deletion variant) for short ones.
        short_chars = max(k, VARIANT_CHARS) if k == 1 else k
        lc = [f"l_{c}" for c in lcols]
        rc = [f"r_{c}" for c in rcols]
        seg = _segments(L, "__ln", k, short_chars).select(*lc, "__ln", F.lit(0).alias("__kind"), "__len", "__i", "__seg")
        prb = _probes(R, "__rn", k, short_chars).select(*rc, "__rn", F.lit(0).alias("__kind"), "__len", "__i", "__seg")
        short_l = _deletion_variants(L.filter(F.length("__ln") <= short_chars), "__ln", k)
        short_r = _deletion_variants(R.filter(F.length("__rn") <= short_chars + k), "__rn", k)
        short = [F.lit(1).alias("__kind"), F.lit(0).alias("__len"), F.lit(0).alias("__i"), F.col("__var").alias("__seg")]
        lkeys = seg.unionByName(short_l.select(*lc, "__ln", *short))
        rkeys = prb.unionByName(short_r.select(*rc, "__rn", *short))
        cand = spread_join(lkeys, rkeys, ["__kind", "__len", "__i", "__seg"])
        cand = cand.select(*out_cols, "__ln", "__rn").dropDuplicates()
    dist = F.levenshtein(F.col("__ln"), F.col("__rn"), k)
    out = cand.withColumn("distance", dist).filter(F.col("distance") >= 0)
    return out.drop("__ln", "__rn")


def _distinct_values(values: DataFrame, col: str) -> DataFrame:
    """The distinct non-NULL values of ``col`` as column ``v``, materialized once."""
    return checkpointed(values.select(F.col(col).alias("v")).filter(F.col("v").isNotNull()).distinct())


def _similar(vals: DataFrame, k: int) -> DataFrame:
    v = vals.withColumn("n", F.lower("v"))
    pairs = similarity_join(v, "n", v, "n", k).filter(F.col("l_v") < F.col("r_v"))
    return pairs.select(F.col("l_v").alias("name_a"), F.col("r_v").alias("name_b"), F.col("distance").cast("int"))


def similarity_pairs(values: DataFrame, col: str, k: int) -> DataFrame:
    """Pairs of distinct values within case-insensitive edit distance ``k``.

    Columns ``name_a, name_b, distance`` with ``name_a < name_b``; values equal after
    lower-casing pair with distance 0. ``values`` may hold repeats and NULLs.
    """
    return _similar(_distinct_values(values, col), k)


def _acronyms(vals: DataFrame, k: int) -> DataFrame:
    multi = vals.filter(is_multi_part("v")).withColumn("n", F.lower(initials("v")))
    single = vals.filter(~is_multi_part("v")).withColumn("n", F.lower("v"))
    pairs = similarity_join(multi, "n", single, "n", k)
    return pairs.select(
        F.col("l_v").alias("long_name"), F.col("r_v").alias("short_name"), F.col("distance").cast("int")
    )


def acronym_pairs(values: DataFrame, col: str, k: int = 0) -> DataFrame:
    """Pairs (long_name, short_name) of a multi-part value and a single-part value whose
    lower-cased initials and lower-cased text lie within edit distance ``k``.

    A value is multi-part when it contains a space, '-', '.' or '_'; its initials are
    the first characters of its non-empty parts.
    """
    return _acronyms(_distinct_values(values, col), k)


def _name_pairs(vals: DataFrame, k: int) -> DataFrame:
    # One similarity join yields both kinds of candidate: every value is probed under
    # its lower-cased text, and a multi-part value also under its lower-cased initials.
    # This is a superset of the plain and acronym pairs; the exact name distance below
    # decides.
    plain = vals.select("v", F.lower("v").alias("n"))
    acro = vals.filter(is_multi_part("v")).select("v", F.lower(initials("v")).alias("n"))
    found = similarity_join(plain.unionByName(acro), "n", plain, "n", k).filter(F.col("l_v") != F.col("r_v"))
    cand = found.select(F.least("l_v", "r_v").alias("a"), F.greatest("l_v", "r_v").alias("b")).dropDuplicates()
    a, b = F.col("a"), F.col("b")
    plain_d = F.levenshtein(F.lower(a), F.lower(b))
    ma, mb = is_multi_part(a), is_multi_part(b)
    acro_d = F.when(ma & ~mb, F.levenshtein(F.lower(initials(a)), F.lower(b))).when(
        mb & ~ma, F.levenshtein(F.lower(initials(b)), F.lower(a))
    )
    d = F.least(plain_d, F.coalesce(acro_d, plain_d))
    pairs = checkpointed(cand.withColumn("distance", d.cast("int")).filter(F.col("distance") <= k))
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "distance"))


def name_distance_pairs(values: DataFrame, col: str, k: int) -> DataFrame:
    """Pairs (a, b), both orders, of distinct values whose name distance is <= ``k``.

    The name distance is the lower-cased edit distance; when exactly one value is
    multi-part it is the smaller of that and the distance between the other value and
    the multi-part value's initials.
    """
    return _name_pairs(_distinct_values(values, col), k)


def fuzzy_buckets(df: DataFrame, col: str, tolerance: int, within: Sequence[str] = ()) -> DataFrame:
    """Map spelling variants of a column's values to one representative, independent of
    row order.

    Values (NULL excluded) are ranked by frequency descending, then value ascending. A
    value is a leader when no higher-ranked value lies within ``tolerance`` (name
    distance). Every other value maps to its nearest leader within the tolerance (ties
    by rank), else to itself; there is no chaining through non-leaders. With ``within``
    (columns that are never NULL), each of their groups has its own ranks and leaders.

    Columns: ``*within, value, frequency, leader, representative``.
    """
    within = list(within)
    vals = df.filter(F.col(col).isNotNull()).groupBy(*within, F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("frequency"))
    vals = checkpointed(vals)
    if tolerance <= 0:
        return vals.select(*within, "value", "frequency", F.lit(True).alias("leader"), F.col("value").alias("representative"))
    pairs = _name_pairs(vals.select(F.col("value").alias("v")).distinct(), int(tolerance))
    fa = vals.select(*within, F.col("value").alias("a"), F.col("frequency").alias("fa"))
    fb = vals.select(*within, F.col("value").alias("b"), F.col("frequency").alias("fb"))
    pairs = pairs.join(fa, "a").join(fb, [*within, "b"])
    higher = (F.col("fb") > F.col("fa")) | ((F.col("fb") == F.col("fa")) & (F.col("b") < F.col("a")))
    followers = pairs.filter(higher).select(*within, F.col("a").alias("value")).distinct()
    leaders = vals.join(followers, [*within, "value"], "left_anti").select(*within, "value")
    to_leader = pairs.join(leaders.withColumnRenamed("value", "b"), [*within, "b"])
    best = to_leader.groupBy(*within, F.col("a").alias("value")).agg(
        F.min(F.struct("distance", (-F.col("fb")).alias("nf"), F.col("b").alias("rep"))).alias("__best")
    )
    keys = [*within, "value"]
    out = vals.join(followers.withColumn("__follower", F.lit(True)), keys, "left").join(best, keys, "left")
    return checkpointed(out.select(
        *within,
        "value",
        "frequency",
        F.col("__follower").isNull().alias("leader"),
        F.coalesce(F.col("__best.rep"), F.col("value")).alias("representative"),
    ))


def apply_buckets(df: DataFrame, col: str, buckets: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Replace ``col`` by its representative from :func:`fuzzy_buckets`; NULL stays NULL."""
    m = buckets.select(*within, F.col("value").alias(col), F.col("representative").alias("__rep"))
    out = df.join(m, [*within, col], "left").withColumn(col, F.coalesce("__rep", col))
    return out.select(*df.columns)
