"""Exact distinct members per item and per item pair over trailing windows.

The question: for every label day L in a range, how many distinct members
(users) have at least one (member, item, day) row with day in the trailing
window [L - (T-1), L], per item, and per ordered pair of items?

Re-running a self-join per day repeats almost all of the work, because
neighbouring windows share T-1 days. Instead, all days are answered by one
plan:

1. Active intervals. A row on day s counts for the windows labelled s to
   s+T-1. For each (member, item) the distinct days are merged into maximal
   runs whose coverages touch (the next day is at most T days later), giving
   disjoint intervals [lo, hi] of label days, clipped to the label range.
   Per (member, item) there are at most as many rows as distinct days, so the
   window that finds the runs never holds an unbounded group.
2. Per item: each interval is +1 at lo and -1 at hi+1. Summing these
   per (item, day) (combined map-side) and taking a running sum per item
   gives the count as a step function: segments [lo, hi] with a constant
   count. An item has at most two events per label day, so the running sum
   is bounded per group too.
3. Per pair: intervals of one member are matched with each other (only
   item_1 < item_2; the pair counts are symmetric and the diagonal is step 2)
   and intersected; each intersection is +1/-1 events as above. Because a
   member's intervals per item are disjoint, no DISTINCT is needed.
   Items are dealt into blocks, and each pair of blocks is counted by itself.
   Members with few items send it their intersections. A heavy member (a bot)
   sends its intervals, which are matched there, so many tasks share its pairs
   and they are never shuffled. Where only some pairs are asked for, the
   others are dropped before counting.
4. Segments are expanded into days only where a per-day table is asked for.

Nothing is approximated and no member or pair is capped.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from recolens.session import cut_lineage

OVERLAPS_AT_ONCE = 2_000_000


def _d(value) -> F.Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)))


def active_intervals(
    rows: DataFrame,
    member: str,
    item: str,
    day: str,
    label_first,
    label_last,
    window_days: int,
) -> DataFrame:
    """Disjoint label-day intervals during which a member is counted for an item.

    Returns (member, item, lo, hi). Rows with a NULL member or item are
    dropped (they can never join a member to itself or name an item). Only
    rows with ``day`` in [label_first - (T-1), label_last] can matter and
    only those are read.
    """
    t = int(window_days)
    if t < 1:
        raise ValueError("window_days must be at least 1")
    first_share = F.date_sub(_d(label_first), t - 1)
    days = (
        rows.where(F.col(day).between(first_share, _d(label_last)))
        .where(F.col(member).isNotNull() & F.col(item).isNotNull())
        .select(F.col(member).alias("member"), F.col(item).alias("item"), F.col(day).alias("day"))
        .distinct()
    )
    w = Window.partitionBy("member", "item").orderBy("day")
    runs = days.withColumn(
        "run",
        F.sum(
            F.when(F.datediff(F.col("day"), F.lag("day").over(w)) <= t, F.lit(0)).otherwise(F.lit(1))
        ).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    return (
        runs.groupBy("member", "item", "run")
        .agg(F.min("day").alias("lo"), F.max("day").alias("last_day"))
        .select(
            F.col("member").alias(member),
            F.col("item").alias(item),
            F.greatest(F.col("lo"), _d(label_first)).alias("lo"),
            F.least(F.date_add(F.col("last_day"), t - 1), _d(label_last)).alias("hi"),
        )
        .where(F.col("lo") <= F.col("hi"))
    )


def step_segments(events: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    """Turn (keys, day, delta) events into constant segments (keys, lo, hi, count).

    Events are summed per (keys, day) with map-side combining; the running
    sum over each key's days gives the count from that day until the next
    event. Zero-count stretches are dropped.
    """
    agg = events.groupBy(*keys, "day").agg(F.sum("delta").alias("delta")).where(F.col("delta") != 0)
    w = Window.partitionBy(*keys).orderBy("day")
    return (
        agg.select(
            *keys,
            F.col("day").alias("lo"),
            F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(count_col),
            F.date_sub(F.lead("day").over(w), 1).alias("hi"),
        )
        .where(F.col(count_col) > 0)
        .select(*keys, "lo", "hi", count_col)
    )


def interval_events(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.col("lo").alias("day"), F.lit(1).alias("delta")),
                F.struct(F.date_add(F.col("hi"), 1).alias("day"), F.lit(-1).alias("delta")),
            )
        ).alias("e"),
    ).select(*keys, "e.day", "e.delta")


def distinct_count_segments(intervals: DataFrame, item: str, count_col: str = "count") -> DataFrame:
    """Per item, segments (item, lo, hi, count) of distinct active members.

    The members' intervals per item are disjoint, so counting overlapping
    intervals counts distinct members.
    """
    return step_segments(interval_events(intervals, [item]), [item], count_col)


def interval_pairs(intervals: DataFrame, member: str, item: str, rows_per_block: int = 4096) -> DataFrame:
    """Overlaps of one member's intervals on two different items.

    Returns (item_1, item_2, lo, hi) with item_1 < item_2, one row per member
    and overlapping interval pair. A member's items are dealt into blocks of
    about ``rows_per_block`` intervals, and each pair of blocks is matched on
    its own. So the quadratic work of a heavy member is spread over many
    tasks of equal size, however heavy the member is, and each of its n
    intervals is copied about n / rows_per_block times.
    """
    load = intervals.groupBy(member).agg(F.ceil(F.count(F.lit(1)) / rows_per_block).cast("int").alias("blocks"))
    x = intervals.join(load, member).withColumn("block", F.pmod(F.xxhash64(item), F.col("blocks")).cast("int"))
    left = x.select(
        F.col(member).alias("m"),
        F.col("block").alias("i"),
        F.explode(F.sequence("block", F.col("blocks") - 1)).alias("j"),
        F.col(item).alias("item_a"),
        F.col("lo").alias("lo_a"),
        F.col("hi").alias("hi_a"),
    )
    right = x.select(
        F.col(member).alias("m"),
        F.explode(F.sequence(F.lit(0), "block")).alias("i"),
        F.col("block").alias("j"),
        F.col(item).alias("item_b"),
        F.col("lo").alias("lo_b"),
        F.col("hi").alias("hi_b"),
    )
    # The join's input is small next to its output (pairs grow with the square
    # of a member's intervals), so both sides are hash-partitioned on the join
    # key into the session's shuffle partition count: adaptive execution
    # would otherwise coalesce them by input size into a few tasks.
    n = int(intervals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = left.repartition(n, "m", "i", "j").join(right.repartition(n, "m", "i", "j"), ["m", "i", "j"])
    # Within one block every pair is met in both orders, between two blocks in one.
    once = (F.col("i") < F.col("j")) | (F.col("item_a") < F.col("item_b"))
    return joined.where(once & (F.col("lo_a") <= F.col("hi_b")) & (F.col("lo_b") <= F.col("hi_a"))).select(
        F.least("item_a", "item_b").alias("item_1"),
        F.greatest("item_a", "item_b").alias("item_2"),
        F.greatest("lo_a", "lo_b").alias("lo"),
        F.least("hi_a", "hi_b").alias("hi"),
    )


def wanted_interval_pairs(intervals: DataFrame, member: str, item: str, pairs: DataFrame, rows_per_block: int = 4096) -> DataFrame:
    """The rows of ``interval_pairs`` for the given item pairs (item_1, item_2, any order) only.

    Items of no wanted pair are left out first. A member has few items, so
    matching each member's own items and keeping the wanted pairs takes far
    fewer rows than looking up the members of every wanted pair.
    """
    wanted = (
        pairs.select(F.least("item_1", "item_2").alias("item_1"), F.greatest("item_1", "item_2").alias("item_2"))
        .where(F.col("item_1") < F.col("item_2"))
        .distinct()
    )
    items = wanted.select(F.explode(F.array("item_1", "item_2")).alias(item)).distinct()
    overlaps = interval_pairs(intervals.join(items, item, "left_semi"), member, item, rows_per_block)
    return overlaps.join(wanted, ["item_1", "item_2"], "left_semi")


def counted_pairs(blocks: tuple[pa.Scalar, ...], rows: pa.Table, items: np.ndarray, wanted: np.ndarray | None) -> Iterator[tuple[np.ndarray, ...]]:
    """Pair, first day, last day and number of common members, for the pairs of an item of the first block with one of the second.

    Rows are members' intervals on items of both blocks (without a
    ``partner``) and overlaps of a member's intervals on two items. A pair is
    the place of its first item in ``items`` times their number, plus the
    place of its second. Pairs come in order, then days. Items of the first
    block are taken a few at a time, so that about ``OVERLAPS_AT_ONCE``
    overlaps are held at once.
    """
    if not len(rows) or (wanted is not None and not len(wanted)):
        return
    block, member, item, partner, lo, hi = (rows[c].to_numpy() for c in ("block", "member", "item", "partner", "lo", "hi"))
    one, two = (b.as_py() for b in blocks)
    span, n_items = partner < 0, len(items)
    item, partner = np.searchsorted(items, item), np.searchsorted(items, partner)
    listed, first, second = (np.flatnonzero(x) for x in (~span, span & (block == one), span & (block == two)))
    first, second, listed = first[np.argsort(item[first])], second[np.argsort(member[second])], listed[np.argsort(item[listed])]
    begin, end = (np.searchsorted(member[second], member[first], side) for side in ("left", "right"))
    met = end - begin
    from_day = lo.min()
    days = int(hi.max() - from_day) + 2

    work = np.bincount(item[first], met, n_items) + np.bincount(item[listed], minlength=n_items)
    steps = np.flatnonzero(np.diff(np.cumsum(work).astype(np.int64) // OVERLAPS_AT_ONCE)) + 1
    for ends in zip([0, *steps], [*steps, n_items]):
        rows_1 = np.arange(*np.searchsorted(item[first], ends))
        n = met[rows_1]
        x = np.repeat(rows_1, n)
        y = np.arange(len(x)) + np.repeat(begin[rows_1] - np.cumsum(n) + n, n)
        x, y = first[x], second[y]
        start, stop = np.maximum(lo[x], lo[y]), np.minimum(hi[x], hi[y]) + 1
        kept = start < stop
        if one == two:  # every pair is met in both orders
            kept &= item[x] < item[y]
        also = listed[slice(*np.searchsorted(item[listed], ends))]
        pair = np.concatenate([(item[x] * n_items + item[y])[kept], item[also] * n_items + partner[also]])
        start, stop = np.concatenate([start[kept], lo[also]]), np.concatenate([stop[kept], hi[also] + 1])
        if wanted is not None:
            kept = np.isin(pair, wanted[slice(*np.searchsorted(wanted, np.multiply(ends, n_items)))])
            pair, start, stop = pair[kept], start[kept], stop[kept]
        if not len(pair):
            continue
        pair, start, stop = pair * days, start - from_day, stop - from_day
        # In order of pair and day, a running sum of starts less ends is each pair's count; it ends at 0.
        events = np.sort(np.concatenate([(pair + start) * 2 + 1, (pair + stop) * 2]))
        count, when = np.cumsum((events & 1) * 2 - 1), events >> 1
        last = np.append(when[1:] != when[:-1], True)
        count, when = count[last], when[last]
        changed = np.diff(count, prepend=0) != 0
        count, when = count[changed], when[changed]
        at = np.flatnonzero(count > 0)
        pair, start = np.divmod(when[at], days)
        yield pair, start + from_day, when[at + 1] % days - 1 + from_day, count[at]


def with_names(blocks: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch], only_asked: bool) -> tuple[pa.Table, pa.Table, np.ndarray, Iterator[tuple[np.ndarray, ...]]]:
    """The items of two blocks, the rows that ask for pairs of them, the asked pairs (below 0 if unknown) and the counted pairs.

    A row with a ``name`` names an item; with an ``other_name`` too, it asks for a pair.
    All that ask for the same pair on the same day count as one.
    """
    rows = pa.Table.from_batches(batches)
    named, asks = pc.is_valid(rows["name"]), pc.is_valid(rows["other_name"])
    known, asked, rows = rows.filter(pc.and_not(named, asks)).sort_by("item"), rows.filter(asks), rows.filter(pc.invert(named))
    asked = asked.group_by(["lo", "name", "other_name"], use_threads=False).aggregate([])
    ends = [pc.index_in(asked[c], known["name"]).fill_null(-1).to_numpy().astype(np.int64) for c in ("name", "other_name")]
    of_first = known["block"].to_numpy() == blocks[0].as_py()
    if blocks[0] == blocks[1]:
        swapped = ends[0] > ends[1]
    else:
        swapped = ~of_first[ends[0]] if len(known) else np.zeros(len(asked), bool)
    pair = np.where(swapped, ends[1], ends[0]) * len(known) + np.where(swapped, ends[0], ends[1])
    pair[np.minimum(*ends) < 0] = -1
    return known, asked, pair, counted_pairs(blocks, rows, known["item"].to_numpy(), np.unique(pair[pair >= 0]) if only_asked else None)


def count_overlaps(blocks: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of common members for all pairs of two blocks."""
    known, _, _, counted = with_names(blocks, batches, only_asked=False)
    return segments_of(known, counted)


def count_asked_overlaps(blocks: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of common members for the pairs of two blocks that are asked for."""
    known, _, _, counted = with_names(blocks, batches, only_asked=True)
    return segments_of(known, counted)


def segments_of(known: pa.Table, counted: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Counted pairs with the names of their items."""
    names = known["name"].combine_chunks()
    for pair, lo, hi, count in counted:
        ends = [names.take(x) for x in np.divmod(pair, len(names))]
        days = [pa.array(x.astype(np.int32)).cast(pa.date32()) for x in (lo, hi)]
        yield pa.RecordBatch.from_arrays([*ends, *days, pa.array(count)], ["item_1", "item_2", "lo", "hi", "count"])


def look_up_overlaps(blocks: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The common members of each pair asked for, on the day it is asked for; null if there are none."""
    _, asked, pair, counted = with_names(blocks, batches, only_asked=True)
    day, common = asked["lo"].to_numpy().astype(np.int64), np.zeros(len(asked), np.int64)
    order = np.argsort(pair)
    for found, lo, hi, count in counted:
        at = order[slice(*np.searchsorted(pair[order], [found[0], found[-1] + 1]))]
        # Days count from the first one asked for or found, so that pair and day make one number.
        base = min(day.min(), lo.min())
        width = int(max(day.max(), hi.max()) - base) + 1
        segment = np.searchsorted(found * width + lo - base, pair[at] * width + day[at] - base, "right") - 1
        inside = (segment >= 0) & (found[segment] == pair[at]) & (day[at] <= hi[segment])
        common[at[inside]] = count[segment[inside]]
    columns = [pa.array(day.astype(np.int32)).cast(pa.date32()), asked["name"], asked["other_name"], pa.array(common, mask=common == 0)]
    yield from pa.table(columns, ["day", "item_1", "item_2", "common"]).to_batches()


def rows_for_blocks(members: DataFrame, n_blocks: int) -> DataFrame:
    """What each member sends to the pairs of blocks in which its items are counted: overlaps or intervals, whichever are fewer.

    Overlaps grow with the square of a member's intervals, so one with many
    intervals sends those, a copy for each block in which it has items.
    """
    few = F.size("spans") <= 2 * n_blocks + 1
    a, b, none = F.col("a"), F.col("b"), F.lit(-1).cast("bigint")
    overlaps = members.where(few).select("spans", F.posexplode("spans").alias("at", "a"))
    overlaps = overlaps.select("a", F.explode(F.slice("spans", F.col("at") + 2, F.size("spans"))).alias("b"))
    overlaps = overlaps.where((a["item"] != b["item"]) & (a["lo"] <= b["hi"]) & (b["lo"] <= a["hi"])).select(
        a["block"].alias("block_1"),
        b["block"].alias("block_2"),
        a["block"].alias("block"),
        F.lit(0).cast("bigint").alias("member"),
        a["item"].alias("item"),
        b["item"].alias("partner"),
        F.greatest(a["lo"], b["lo"]).alias("lo"),
        F.least(a["hi"], b["hi"]).alias("hi"),
    )
    copies = members.where(~few).select("member", F.array_distinct("spans.block").alias("others"), F.explode("spans").alias("a"))
    copies = copies.select("member", "a", F.explode("others").alias("other")).select(
        F.least(a["block"], "other"), F.greatest(a["block"], "other"), a["block"], "member", a["item"], none, a["lo"], a["hi"]
    )
    return overlaps.union(copies)


def _in_blocks(intervals: DataFrame, member: str, item: str, asked: DataFrame | None, rows_per_block: int) -> GroupedData:
    """All that concerns the items of two blocks, in one group: members' rows, names, and the pairs (item_1, item_2, day) asked for.

    Items are dealt into blocks, with a pair of blocks for about every
    ``rows_per_block`` / 2 intervals. A member with n intervals sends at most
    n * n / 2 rows, and at most n times the number of blocks.
    """
    n_blocks = math.ceil(math.sqrt(max(1, intervals.count()) / rows_per_block))

    def block(column: str) -> F.Column:
        return F.pmod(F.xxhash64(column), F.lit(n_blocks)).cast("int")

    names = intervals.select(F.col(item).alias("name")).distinct()
    if asked is not None:
        names = names.join(asked.select(F.explode(F.array("item_1", "item_2")).alias("name")).distinct(), "name", "left_semi")
    names = cut_lineage(names.select("name", block("name").alias("block"), F.monotonically_increasing_id().alias("item")), "item-numbers")
    numbered = intervals.select(F.col(member).alias("member"), F.col(item).alias("name"), F.unix_date("lo").alias("lo"), F.unix_date("hi").alias("hi")).join(names, "name")
    # In order of block and item, so that of two intervals the first belongs to the first block.
    spans = F.sort_array(F.collect_list(F.struct("block", "item", "lo", "hi"))).alias("spans")
    members = numbered.groupBy("member").agg(spans).where(F.size("spans") > 1)
    members = cut_lineage(members.select(F.monotonically_increasing_id().alias("member"), "spans"), "member-intervals")

    no_name, none, no_day = F.lit(None).cast("string"), F.lit(0).cast("bigint"), F.lit(0)
    rows = rows_for_blocks(members, n_blocks).withColumns({"name": no_name, "other_name": no_name})
    # Each pair of blocks gets the names of its items, so that no counted pair needs a join to find them.
    called = names.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    rows = rows.union(called.select(F.least("block", "other"), F.greatest("block", "other"), "block", none, "item", none, no_day, no_day, "name", no_name))
    if asked is not None:
        ends = block("item_1"), block("item_2")
        rows = rows.union(asked.select(F.least(*ends), F.greatest(*ends), no_day, none, none, none, F.unix_date("day"), no_day, "item_1", "item_2"))
    # The rows are few next to the work on them, so they keep the session's partition count instead of being coalesced by size.
    n = int(intervals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, "block_1", "block_2").groupBy("block_1", "block_2")


def pair_count_segments(
    intervals: DataFrame,
    member: str,
    item: str,
    pairs: DataFrame | None = None,
    count_col: str = "count",
    rows_per_block: int = 32768,
) -> DataFrame:
    """Segments (item_1, item_2, lo, hi, count) of common members, item_1 < item_2.

    When ``pairs`` (columns item_1, item_2, any order) is given, only those
    pairs are computed.
    """
    if pairs is not None:
        pairs = pairs.where("item_1 <> item_2").select("item_1", "item_2").withColumn("day", F.current_date())
    groups = _in_blocks(intervals, member, item, pairs, rows_per_block)
    counted = groups.applyInArrow(count_overlaps if pairs is None else count_asked_overlaps, "item_1 string, item_2 string, lo date, hi date, count bigint")
    return counted.select(F.least("item_1", "item_2").alias("item_1"), F.greatest("item_1", "item_2").alias("item_2"), "lo", "hi", F.col("count").alias(count_col))


def pair_counts_on_days(intervals: DataFrame, member: str, item: str, asked: DataFrame, rows_per_block: int = 32768) -> DataFrame:
    """``asked`` (day, item_1, item_2) with ``common``, the pair's common members on that day, NULL if there are none.

    Pairs of two different known items are answered where their members are
    counted, so neither segments nor answers have to be joined. Each is
    answered once a day, however often it is asked for. For others, ``common``
    is NULL.
    """
    different = F.coalesce(F.col("item_1") != F.col("item_2"), F.lit(False))
    groups = _in_blocks(intervals, member, item, asked.where(different), rows_per_block)
    found = groups.applyInArrow(look_up_overlaps, "day date, item_1 string, item_2 string, common bigint")
    return found.union(asked.where(~different).select("day", "item_1", "item_2", F.lit(None).cast("bigint")))


def segments_to_days(segments: DataFrame, keys: list[str], day_col: str) -> DataFrame:
    """Expand constant segments into one row per day."""
    others = [c for c in segments.columns if c not in (*keys, "lo", "hi")]
    return segments.select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias(day_col), *keys, *others
    )


def mirror_pairs(off_diagonal: DataFrame, count_col: str) -> DataFrame:
    """Both orders (item_1, item_2) and (item_2, item_1) of each item_1 < item_2 segment."""
    return off_diagonal.select(
        F.explode(
            F.array(
                F.struct(F.col("item_1").alias("a"), F.col("item_2").alias("b")),
                F.struct(F.col("item_2").alias("a"), F.col("item_1").alias("b")),
            )
        ).alias("p"),
        "lo",
        "hi",
        count_col,
    ).select(F.col("p.a").alias("item_1"), F.col("p.b").alias("item_2"), "lo", "hi", count_col)


def ordered_pair_segments(diagonal: DataFrame, off_diagonal: DataFrame, item: str, count_col: str) -> DataFrame:
    """All ordered pairs: the diagonal (item, item) plus both orders of each item_1 < item_2."""
    diag = diagonal.select(
        F.col(item).alias("item_1"), F.col(item).alias("item_2"), "lo", "hi", F.col(count_col)
    )
    return diag.unionByName(mirror_pairs(off_diagonal, count_col))
