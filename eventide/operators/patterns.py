"""Event-pattern matching over ordered sequences, as joins and running scans.

Spark has no ``MATCH_RECOGNIZE``. Each pattern shape here is rewritten into
relational steps:

* positions and "previous/next event that matches a stage" come from running
  scans (:mod:`eventide.operators.ordered`), which stay balanced under key skew;
* strict adjacency is an equi-join on ``(key, position + 1)``, whose key is
  unique, so no join partition is skewed;
* "followed by" (relaxed contiguity) joins a start to the next matching end
  found by a backward scan;
* loops (``c a+ b``, ``b+ c``) number loop events densely per key; a start
  lists the ranks it can use and meets them in an equi-join on the unique
  ``(key, rank)``, so the work follows the size of the output however a hot
  key's events are laid out. Loop events are collected per start by a window,
  or per end by an equi-key aggregation.

After-match skip strategies for a greedy loop are evaluated in closed form from
per-event scan values instead of visiting matches one by one; see
:func:`greedy_loop_matches`.

Matching stages compare columns exactly: case and spaces matter and a null
never matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ordered import Scan, running
from eventide.session import checkpoint_root

# Loop events of a combination that one list of subsets covers.
SUBSET_BITS = 20

SKIP_STRATEGIES = ("none", "to_next", "past_last", "to_first", "to_last")


def strict_pairs(events: DataFrame, first: Column, second: Column, *, by: Sequence[str] = (),
                 order: Sequence[str], balanced: bool = False) -> DataFrame:
    """Adjacent pairs: an event matching ``first`` directly followed by one matching ``second``.

    Adjacency is within ``by`` in ``order``, counting every event. Returns two
    struct columns, ``first`` and ``second``, holding the events' columns;
    matches overlap (three in a row give two).
    """
    cols = events.columns
    pos = running(events.withColumn("__a", first).withColumn("__b", second), by=by, order=order,
                  balanced=balanced, scans={"__pos": Scan("count", F.lit(1))})
    left = pos.filter(F.col("__a")).select(*by, (F.col("__pos") + 1).alias("__next"),
                                           F.struct(*cols).alias("first"))
    right = pos.filter(F.col("__b")).select(*[F.col(k).alias(f"__r_{k}") for k in by],
                                            F.col("__pos").alias("__rpos"),
                                            F.struct(*cols).alias("second"))
    cond = F.col("__next") == F.col("__rpos")
    for k in by:
        cond = cond & (F.col(k) == F.col(f"__r_{k}"))
    return left.join(right, cond, "inner").select(*by, "first", "second")


def event_text(letter: Column, number: Column) -> Column:
    """An event rendered as its letter followed by its number, such as ``a3``.

    A missing number prints as ``null``, as string concatenation on the JVM does.
    """
    return F.concat(letter, F.coalesce(number.cast("string"), F.lit("null")))


def followed_by_first(events: DataFrame, start: Column, end: Column, *, key: str,
                      order: str) -> DataFrame:
    """Each start event paired with the first later end event of its key.

    Returns ``key``, ``start`` and ``end`` structs of the event columns.
    Several starts may share one end.
    """
    cols = events.columns
    scanned = running(events.withColumn("__s", start).withColumn("__e", end), by=[key], order=[order],
                      descending=True,
                      scans={"__next_end": Scan("min", F.when(F.col("__e"), F.col(order)), inclusive=False)})
    starts = scanned.filter(F.col("__s") & F.col("__next_end").isNotNull()).select(
        key, "__next_end", F.struct(*cols).alias("start"))
    ends = scanned.filter(F.col("__e")).select(
        F.col(key).alias("__ek"), F.col(order).alias("__eo"), F.struct(*cols).alias("end"))
    joined = starts.join(ends, (F.col(key) == F.col("__ek")) & (F.col("__next_end") == F.col("__eo")))
    return joined.select(key, "start", "end")


def _written_once(df: DataFrame) -> DataFrame:
    """A reliable copy of scanned events, for plans that read them on several branches."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def loop_matches(events: DataFrame, start: Column, loop: Column, end: Column, *, key: str,
                 order: str, mode: str = "relaxed") -> DataFrame:
    """``start``, then one or more ``loop`` events, then ``end``; other events may sit between stages.

    For a start, let ``l1, l2, ...`` be the loop events after it.

    * ``relaxed``: for every ``k`` with an end after ``lk``: the start,
      ``l1..lk`` and the first end after ``lk``. An end between loop events
      does not stop the loop.
    * ``consecutive``: as relaxed, but ``l1..lk`` must sit at adjacent
      positions (the loop stops at the first non-loop event).
    * ``combinations``: ``l1`` plus any subset of later loop events, taken in
      order, then the first end after the last chosen one. There are
      ``2^(k-2)`` such sets ending at ``lk`` (``k >= 2``), so the output grows
      exponentially with the loop length; that is the pattern's meaning, not
      a cost of the plan.

    Returns ``key``, ``start``, ``loop`` (array of event structs in order) and
    ``end``, plus ``loop_len``.
    """
    if mode not in ("relaxed", "consecutive", "combinations"):
        raise ValueError(f"unknown loop mode {mode!r}")
    cols = events.columns
    flagged = (events
               .withColumn("__is_s", F.coalesce(start, F.lit(False)))
               .withColumn("__is_l", F.coalesce(loop, F.lit(False)))
               .withColumn("__is_e", F.coalesce(end, F.lit(False))))
    both = _written_once(running(flagged, by=[key], order=[order], scans={
        "__pos": Scan("count", F.lit(1)),
        "__rank": Scan("count", F.when(F.col("__is_l"), F.lit(1))),
        "__next_end": Scan("min", F.when(F.col("__is_e"), F.col(order)), inclusive=False, backward=True),
    }))

    starts = both.filter(F.col("__is_s")).select(
        F.col(key).alias("__k"), F.col("__rank").alias("__s_rank"), F.struct(*cols).alias("start"))
    # Loop events with no end after them sit at the tail of a key and can be
    # in no match; the running loop lists never need them.
    loops = both.filter(F.col("__is_l") & F.col("__next_end").isNotNull()).select(
        key, "__rank", "__next_end", (F.col("__pos") - F.col("__rank")).alias("__run"),
        F.struct(*cols).alias("__ev"))
    ends = both.filter(F.col("__is_e")).select(
        F.col(key).alias("__ek"), F.col(order).alias("__eo"), F.struct(*cols).alias("end"))

    # Loop events are numbered densely per key, so the loop events a start can
    # use are a range of ranks: from the first after it up to the last one
    # with an end after it (or, when consecutive, the last of its first run).
    # Each start lists those ranks and meets them in an equi-join on the
    # unique (key, rank): the work follows the output, however the starts and
    # loop events of a hot key are arranged.
    if mode == "consecutive":
        # A gap-free run of loop events keeps position - rank constant; a
        # start's loop lies in the run of the first loop event after it.
        first = loops.select(F.col(key).alias("__fk"), (F.col("__rank") - 1).alias("__fr"),
                             F.col("__run").alias("__s_run"))
        starts = starts.join(first, (F.col("__k") == F.col("__fk")) & (F.col("__s_rank") == F.col("__fr")))
        upper = loops.groupBy(F.col(key).alias("__uk"), F.col("__run").alias("__ur")).agg(
            F.max("__rank").alias("__upper"))
        bounded = starts.join(upper, (F.col("__k") == F.col("__uk")) & (F.col("__s_run") == F.col("__ur")))
    else:
        upper = loops.groupBy(F.col(key).alias("__uk")).agg(F.max("__rank").alias("__upper"))
        bounded = starts.join(upper, F.col("__k") == F.col("__uk"))
    wanted = bounded.filter(F.col("__upper") > F.col("__s_rank")).select(
        "__k", "start", F.explode(F.sequence(F.col("__s_rank") + 1, F.col("__upper"))).alias("__want"))
    pairs = wanted.join(loops, (F.col("__k") == F.col(key)) & (F.col("__want") == F.col("__rank")))
    per_start = Window.partitionBy("__k", "start").orderBy("__rank")
    running_loop = per_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    candidates = pairs.withColumn("__loop", F.collect_list("__ev").over(running_loop))
    matched = candidates.join(ends, (F.col(key) == F.col("__ek")) & (F.col("__next_end") == F.col("__eo")))
    matched = matched.select(key, "start", F.col("__loop").alias("loop"), "end")
    if mode == "combinations":
        matched = _loop_subsets(matched)
    return matched.withColumn("loop_len", F.size("loop"))


def _loop_subsets(matches: DataFrame) -> DataFrame:
    """Expand each (start, l1..lk, end) into every loop ``l1 + subset(l2..l(k-1)) + lk``."""
    inner = "greatest(size(loop) - 2, 0)"
    # A 64-bit mask enumerates the subsets, in two steps so that no row holds a
    # long list of masks; longer loops cannot be listed at all.
    high = F.expr(f"sequence(0L, CASE WHEN {inner} > 62 THEN "
                  f"raise_error('loop too long to enumerate its subsets') "
                  f"ELSE shiftleft(1L, greatest({inner} - {SUBSET_BITS}, 0)) - 1 END)")
    low = F.expr(f"sequence(0L, shiftleft(1L, least({inner}, {SUBSET_BITS})) - 1)")
    expanded = (matches.select("*", F.explode(high).alias("__high")).select("*", F.explode(low).alias("__low"))
                .withColumn("__mask", F.shiftleft("__high", SUBSET_BITS) + F.col("__low")))
    subset = F.expr(
        f"CASE WHEN size(loop) = 1 THEN loop ELSE concat(slice(loop, 1, 1), "
        f"filter(slice(loop, 2, {inner}), (x, i) -> (shiftright(__mask, i) & 1) = 1), "
        f"slice(loop, -1, 1)) END")
    return expanded.select(*[c for c in matches.columns if c != "loop"], subset.alias("loop"))


def greedy_loop_matches(events: DataFrame, loop: Column, end: Column, *, key: str, order: str,
                        skip: str = "none") -> DataFrame:
    """A greedy run of ``loop`` events, then ``end``, under an after-match skip strategy.

    Candidates: for each loop event ``i`` and each later end event ``j``, the
    loop events from ``i`` up to ``j`` (all of them: greedy) and then ``j``.
    Candidates are visited by end, then start; after emitting a match the
    strategy discards remaining candidates whose start is below a cut-off:

    ============  =======================================
    ``none``      nothing is discarded
    ``to_next``   cut-off = match start + 1
    ``past_last`` cut-off = match end + 1
    ``to_first``  cut-off = position of the match's first loop event
    ``to_last``   cut-off = position of the match's last loop event
    ============  =======================================

    Visiting in that order gives closed forms. For an end ``j`` let ``G(j)``
    be the loop events between the previous end and ``j`` (those whose next
    end is ``j``) and ``cut(j)`` the last loop event before the previous end:

    * ``to_next``: every ``i`` in ``G(j)``, with the rest of ``G(j)`` from ``i``;
    * ``past_last``: one match, all of ``G(j)``;
    * ``to_first``: ``cut(j)`` followed by ``G(j)``, and every suffix of ``G(j)``;
    * ``to_last``: ``cut(j)`` followed by ``G(j)`` (just ``G(j)`` when there is
      no ``cut(j)``), and the last loop event before ``j`` alone;
    * ``none``: every loop event before ``j`` starts a match.

    Except for ``none``, whose output is every pair, the work follows the size
    of the output: ``G(j)`` is one group of an equi-key aggregation and
    ``cut(j)`` one equi-join.

    Returns ``key``, ``loop`` (array of event structs) and ``end``.
    """
    if skip not in SKIP_STRATEGIES:
        raise ValueError(f"unknown skip strategy {skip!r}")
    cols = events.columns
    o = F.col(order)
    flagged = (events
               .withColumn("__is_l", F.coalesce(loop, F.lit(False)))
               .withColumn("__is_e", F.coalesce(end, F.lit(False))))
    scanned = _written_once(running(flagged, by=[key], order=[order], scans={
        "__last_l": Scan("max", F.when(F.col("__is_l"), o), inclusive=False),
        "__last_e": Scan("max", F.when(F.col("__is_e"), o), inclusive=False),
        "__l_before": Scan("count", F.when(F.col("__is_l"), F.lit(1)), inclusive=False),
        "__next_e": Scan("min", F.when(F.col("__is_e"), o), inclusive=False, backward=True),
    }))

    loops = scanned.filter(F.col("__is_l")).select(
        key, F.col(order).alias("__i"), (F.col("__l_before") + 1).alias("__l_rank"), "__next_e",
        F.struct(*cols).alias("__ev"))
    all_ends = scanned.filter(F.col("__is_e")).select(
        key, F.col(order).alias("__j"), "__last_l", "__last_e", "__l_before", F.struct(*cols).alias("end"))
    # cut(j): the last loop event before the previous end, looked up on that
    # end's row (an equi-join on a unique key).
    previous = all_ends.select(F.col(key).alias("__pk"), F.col("__j").alias("__pj"),
                               F.col("__last_l").alias("__cut"))
    ends = (all_ends.filter(F.col("__last_l").isNotNull())
            .join(previous, (F.col(key) == F.col("__pk")) & (F.col("__last_e") == F.col("__pj")), "left")
            .select(key, "__j", "__cut", "__l_before", "end"))

    if skip == "none":
        # Every (loop event, later end) pair is a match. Loop events are
        # numbered densely per key, so an end lists the ranks before it and
        # meets them in an equi-join on the unique (key, rank); then each
        # end's loop events are collected from the latest backwards.
        wanted = ends.select(key, "__j", "end",
                             F.explode(F.sequence(F.lit(1).cast("long"), F.col("__l_before"))).alias("__want"))
        pairs = wanted.join(loops.withColumnRenamed(key, "__lk"),
                            (F.col(key) == F.col("__lk")) & (F.col("__want") == F.col("__l_rank")))
        per_end = Window.partitionBy(key, "__j").orderBy(F.col("__i").desc())
        pairs = pairs.withColumn("__loop", F.reverse(F.collect_list("__ev").over(
            per_end.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
        return pairs.select(key, F.col("__loop").alias("loop"), "end")

    groups = (loops.filter(F.col("__next_e").isNotNull())
              .groupBy(key, F.col("__next_e").alias("__j"))
              .agg(F.sort_array(F.collect_list(F.struct(F.col("__i"), F.col("__ev")))).alias("__g")))
    cut_events = loops.select(F.col(key).alias("__ck"), F.col("__i").alias("__ci"), F.col("__ev").alias("__cut_ev"))
    per_end = ends.join(groups, [key, "__j"], "left").withColumn(
        "__g", F.coalesce(F.col("__g"), F.array().cast(groups.schema["__g"].dataType)))
    per_end = per_end.join(cut_events, (F.col(key) == F.col("__ck")) & (F.col("__cut") == F.col("__ci")), "left")
    group = F.transform("__g", lambda x: x["__ev"])
    with_cut = F.when(F.col("__cut_ev").isNotNull(), F.concat(F.array(F.col("__cut_ev")), group)).otherwise(group)

    if skip == "past_last":
        loops_out = F.array(group)
    elif skip == "to_next":
        loops_out = F.transform(group, lambda _, k: F.slice(group, k + 1, F.size(group) - k))
    elif skip == "to_first":
        suffixes = F.transform(group, lambda _, k: F.slice(group, k + 1, F.size(group) - k))
        loops_out = F.when(F.col("__cut_ev").isNotNull(), F.concat(F.array(with_cut), suffixes)).otherwise(suffixes)
    else:
        last_alone = F.array(F.element_at(with_cut, -1))
        loops_out = F.when(F.size(with_cut) > 1, F.array(with_cut, last_alone)).otherwise(F.array(with_cut))
    matches = per_end.select(key, "end", F.explode(loops_out).alias("loop"))
    return matches.filter(F.size("loop") > 0).select(key, "loop", "end")


def loop_matches_within(events: DataFrame, start: Column, loop: Column, end: Column, *, key: str,
                        time: str, order: str, within: int) -> DataFrame:
    """``start``, one or more ``loop`` events, then ``end``, with less than ``within`` from first to last.

    Events of a key are ordered by ``(time, order)``; other events may sit
    between stages. For every ``k``, the first ``k`` loop events after a start and
    the first end after them are a match if its ``time`` is near enough.

    Time is cut into pieces of ``within``. A match lies in the piece of its start
    and the next one, so each event goes to the groups of both, and no group holds
    more of a busy key than two pieces.

    Returns ``key``, ``start``, ``loop`` (an array) and ``end``, each event as a
    struct of ``time`` and ``order``, plus ``loop_len``.
    """
    at = F.struct(F.col(time).alias(time), F.col(order).alias(order))
    piece = F.floor(F.col(time) / within)
    staged = events.select(
        key, time, at.alias("__at"), piece.alias("__own"), *[F.coalesce(stage, F.lit(False)).alias(name) for name, stage in
                                                           (("__is_s", start), ("__is_l", loop), ("__is_e", end))])
    spread = staged.filter("__is_s OR __is_l OR __is_e").withColumn(
        "__piece", F.explode(F.array(F.col("__own") - 1, F.col("__own"))))
    group = Window.partitionBy(key, "__piece")
    later = group.orderBy(F.col("__at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    near = group.orderBy(time).rangeBetween(Window.currentRow, within - 1)
    ended = spread.withColumn("__end", F.min(F.when(F.col("__is_e"), F.col("__at"))).over(later))
    usable = F.when(F.col("__is_l") & F.col("__end").isNotNull(), F.struct("__at", "__end"))
    starts = ended.withColumn("__loops", F.sort_array(F.collect_list(usable).over(near))).filter(
        F.col("__is_s") & (F.col("__own") == F.col("__piece")))
    # Ends never step back along the loop events, so those near enough come first.
    loops = F.filter("__loops", lambda x: (x["__at"] > F.col("__at")) & (x["__end"][time] - F.col(time) < within))
    matches = starts.withColumn("__loops", loops).select(
        key, F.col("__at").alias("start"), "__loops", F.posexplode("__loops").alias("__k", "__last"))
    return matches.select(
        key, "start", F.transform(F.slice("__loops", F.lit(1), F.col("__k") + 1), lambda x: x["__at"]).alias("loop"),
        F.col("__last.__end").alias("end"), (F.col("__k") + 1).alias("loop_len"))
