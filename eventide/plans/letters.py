"""Pattern jobs over ``letter_events`` and ``timed_letters``: many letter streams, interleaved.

Each ``stream_id`` is its own sequence in ``seq`` order. A stage matches when
``s`` equals its letter exactly. Matches render as text such as ``c1 a1 a2 b1``:
each event's letter followed by its occurrence number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.patterns import (
    event_text, followed_by_first, greedy_loop_matches, loop_matches, loop_matches_within,
)
from eventide.sources.tables import read_table

TABLE = "letter_events"


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE).select("seq", "stream_id", "s", "no")


def _is(letter: str) -> Column:
    return F.col("s") == F.lit(letter)


def _text(ev: Column) -> Column:
    return event_text(ev["s"], ev["no"])


def _loop_text(loop: Column) -> Column:
    return F.array_join(F.transform(loop, lambda x: event_text(x["s"], x["no"])), " ")


def _loop_job(spark: SparkSession, base_dir: str, mode: str) -> DataFrame:
    matches = loop_matches(_events(spark, base_dir), _is("c"), _is("a"), _is("b"),
                           key="stream_id", order="seq", mode=mode)
    return matches.select(
        "stream_id", F.col("start.seq").alias("start_seq"),
        F.transform("loop", lambda x: x["seq"]).alias("loop_seqs"),
        F.col("end.seq").alias("end_seq"), F.col("loop_len").cast("int"),
        F.concat_ws(" ", _text(F.col("start")), _loop_text(F.col("loop")), _text(F.col("end"))).alias("text"))


def letter_loop_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """``c``, one or more ``a`` (relaxed), then ``b``: every match."""
    return _loop_job(spark, base_dir, "relaxed")


def letter_loop_consecutive(spark: SparkSession, base_dir: str) -> DataFrame:
    """``c``, a run of adjacent ``a`` events, then ``b``."""
    return _loop_job(spark, base_dir, "consecutive")


def letter_loop_combinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """``c``, the first ``a`` plus any subset of later ones, then the next ``b``."""
    return _loop_job(spark, base_dir, "combinations")


def letter_loop_within(spark: SparkSession, base_dir: str) -> DataFrame:
    """``c``, one or more ``a``, then ``b`` in event-time order, all within ten seconds."""
    events = read_table(spark, base_dir, "timed_letters")
    matches = loop_matches_within(events, _is("c"), _is("a"), _is("b"), key="stream_id", time="ts_ms", order="seq",
                                  within=10_000)
    return matches.select(
        "stream_id", F.col("start.seq").alias("start_seq"), F.transform("loop", lambda x: x["seq"]).alias("loop_seqs"),
        F.col("end.seq").alias("end_seq"), "loop_len", (F.col("end.ts_ms") - F.col("start.ts_ms")).alias("span_ms"))


LETTER_LOOP_WITHIN_SQL = """
WITH ev AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY stream_id ORDER BY ts_ms, seq) AS pos FROM timed_letters
), ended AS (
  SELECT *, MIN(CASE WHEN s = 'b' THEN pos END) OVER (
              PARTITION BY stream_id ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS b_pos
  FROM ev
)
SELECT c.stream_id, c.seq AS start_seq,
       list(a.seq) OVER (PARTITION BY c.seq ORDER BY a.pos) AS loop_seqs, b.seq AS end_seq,
       CAST(COUNT(*) OVER (PARTITION BY c.seq ORDER BY a.pos) AS INTEGER) AS loop_len, b.ts_ms - c.ts_ms AS span_ms
FROM ended c
JOIN ended a ON a.stream_id = c.stream_id AND a.s = 'a' AND a.pos > c.pos
JOIN ended b ON b.stream_id = a.stream_id AND b.pos = a.b_pos AND b.ts_ms - c.ts_ms < 10000
WHERE c.s = 'c'
"""


def letter_followed_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ``c`` paired with the first later ``b`` of its stream."""
    pairs = followed_by_first(_events(spark, base_dir), _is("c"), _is("b"), key="stream_id", order="seq")
    return pairs.select("stream_id", F.col("start.seq").alias("start_seq"), F.col("end.seq").alias("end_seq"),
                        F.concat_ws(" ", _text(F.col("start")), _text(F.col("end"))).alias("text"))


def _greedy_job(spark: SparkSession, base_dir: str, skip: str) -> DataFrame:
    matches = greedy_loop_matches(_events(spark, base_dir), _is("b"), _is("c"),
                                  key="stream_id", order="seq", skip=skip)
    return matches.select(
        "stream_id", F.col("loop")[0]["seq"].alias("start_seq"), F.col("end.seq").alias("end_seq"),
        F.transform("loop", lambda x: x["seq"]).alias("loop_seqs"),
        F.concat_ws(" ", _loop_text(F.col("loop")), _text(F.col("end"))).alias("text"))


def greedy_skip_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greedy ``b+`` then ``c``, skipping to the first ``b`` of each match."""
    return _greedy_job(spark, base_dir, "to_first")


def greedy_no_skip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greedy ``b+`` then ``c``, every match."""
    return _greedy_job(spark, base_dir, "none")


def greedy_skip_to_next(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greedy ``b+`` then ``c``, at most one match per start event."""
    return _greedy_job(spark, base_dir, "to_next")


def greedy_skip_past_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greedy ``b+`` then ``c``, non-overlapping matches."""
    return _greedy_job(spark, base_dir, "past_last")


def greedy_skip_to_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greedy ``b+`` then ``c``, resuming from the last ``b`` of each match."""
    return _greedy_job(spark, base_dir, "to_last")


# The same results in SQL. Positions number every event of a stream.
_LETTER_BASE = """
WITH ev AS (
  SELECT seq, stream_id, s, no, s || coalesce(CAST(no AS VARCHAR), 'null') AS t,
         ROW_NUMBER() OVER (PARTITION BY stream_id ORDER BY seq) AS pos
  FROM letter_events
)"""

LETTER_FOLLOWED_BY_SQL = _LETTER_BASE + """
SELECT c.stream_id, c.seq AS start_seq, b.seq AS end_seq, c.t || ' ' || b.t AS text
FROM ev c JOIN ev b ON b.stream_id = c.stream_id AND b.s = 'b' AND b.pos = (
  SELECT MIN(x.pos) FROM ev x WHERE x.stream_id = c.stream_id AND x.s = 'b' AND x.pos > c.pos)
WHERE c.s = 'c'
"""

# For a c and a k-th a after it (with some b after that a): the loop is the
# a's from the first after c up to that one.
_LOOP_PAIRS = _LETTER_BASE + """,
pairs AS (
  SELECT c.stream_id, c.seq AS start_seq, c.t AS c_t, c.pos AS c_pos, a.seq AS a_seq, a.pos AS a_pos,
         (SELECT MIN(b.pos) FROM ev b WHERE b.stream_id = c.stream_id AND b.s = 'b' AND b.pos > a.pos) AS b_pos
  FROM ev c JOIN ev a ON a.stream_id = c.stream_id AND a.s = 'a' AND a.pos > c.pos
  WHERE c.s = 'c'
), matches AS (
  SELECT p.stream_id, p.start_seq, p.c_t, p.a_pos AS last_pos, p.b_pos,
         (SELECT list(x.seq ORDER BY x.pos) FROM ev x
           WHERE x.stream_id = p.stream_id AND x.s = 'a' AND x.pos > p.c_pos AND x.pos <= p.a_pos) AS loop_seqs,
         (SELECT string_agg(x.t, ' ' ORDER BY x.pos) FROM ev x
           WHERE x.stream_id = p.stream_id AND x.s = 'a' AND x.pos > p.c_pos AND x.pos <= p.a_pos) AS loop_t,
         (SELECT COUNT(*) FROM ev x
           WHERE x.stream_id = p.stream_id AND x.pos > (SELECT MIN(y.pos) FROM ev y WHERE y.stream_id = p.stream_id
                 AND y.s = 'a' AND y.pos > p.c_pos) AND x.pos <= p.a_pos AND x.s IS DISTINCT FROM 'a') AS gaps
  FROM pairs p WHERE p.b_pos IS NOT NULL
)"""

_LOOP_SELECT = """
SELECT m.stream_id, m.start_seq, m.loop_seqs, b.seq AS end_seq, CAST(len(m.loop_seqs) AS INTEGER) AS loop_len,
       m.c_t || ' ' || m.loop_t || ' ' || b.t AS text
FROM matches m JOIN ev b ON b.stream_id = m.stream_id AND b.pos = m.b_pos
"""

LETTER_LOOP_MATCH_SQL = _LOOP_PAIRS + _LOOP_SELECT
LETTER_LOOP_CONSECUTIVE_SQL = _LOOP_PAIRS + _LOOP_SELECT + " WHERE m.gaps = 0\n"

# Combinations: the first a after a c, extended step by step with any later
# a, each set ending at the first b after its last chosen a.
LETTER_LOOP_COMBINATIONS_SQL = _LETTER_BASE.replace("WITH ev AS", "WITH RECURSIVE ev AS", 1) + """,
a AS (SELECT stream_id, pos, seq, t FROM ev WHERE s = 'a'),
firsts AS (
  SELECT c.stream_id, c.seq AS start_seq, c.t AS c_t,
         (SELECT MIN(a.pos) FROM a WHERE a.stream_id = c.stream_id AND a.pos > c.pos) AS a1
  FROM ev c WHERE c.s = 'c'
),
sets(stream_id, start_seq, c_t, last_pos, seqs, texts) AS (
  SELECT f.stream_id, f.start_seq, f.c_t, a.pos, [a.seq], [a.t]
  FROM firsts f JOIN a ON a.stream_id = f.stream_id AND a.pos = f.a1
  UNION ALL
  SELECT s.stream_id, s.start_seq, s.c_t, a.pos, list_append(s.seqs, a.seq), list_append(s.texts, a.t)
  FROM sets s JOIN a ON a.stream_id = s.stream_id AND a.pos > s.last_pos
),
ends AS (
  SELECT s.*, (SELECT MIN(b.pos) FROM ev b WHERE b.stream_id = s.stream_id AND b.s = 'b'
                                                  AND b.pos > s.last_pos) AS b_pos
  FROM sets s
)
SELECT e.stream_id, e.start_seq, e.seqs AS loop_seqs, b.seq AS end_seq, CAST(len(e.seqs) AS INTEGER) AS loop_len,
       e.c_t || ' ' || array_to_string(e.texts, ' ') || ' ' || b.t AS text
FROM ends e JOIN ev b ON b.stream_id = e.stream_id AND b.pos = e.b_pos
"""

# Greedy b+ then c, visited by end then start, with each skip strategy applied
# by a recursive walk over the candidates of a stream.
_GREEDY_BASE = _LETTER_BASE + """,
cand AS (
  SELECT b.stream_id, b.pos AS i, c.pos AS j, c.seq AS end_seq, c.t AS c_t,
         ROW_NUMBER() OVER (PARTITION BY b.stream_id ORDER BY c.pos, b.pos) AS visit
  FROM ev b JOIN ev c ON c.stream_id = b.stream_id AND c.s = 'c' AND c.pos > b.pos
  WHERE b.s = 'b'
),
lastb AS (
  SELECT cand.*, (SELECT MAX(x.pos) FROM ev x WHERE x.stream_id = cand.stream_id AND x.s = 'b' AND x.pos < cand.j) AS last_b
  FROM cand
)"""


def _greedy_sql(cutoff) -> str:
    """``cutoff(prefix)`` is the SQL cut-off of a match whose columns carry ``prefix``."""
    base = _GREEDY_BASE.replace("WITH ev AS", "WITH RECURSIVE ev AS", 1)
    return base + f""",
walk AS (
  SELECT stream_id, visit, i, j, last_b, true AS emitted, {cutoff("")} AS cut FROM lastb WHERE visit = 1
  UNION ALL
  SELECT n.stream_id, n.visit, n.i, n.j, n.last_b, n.i >= w.cut AS emitted,
         CASE WHEN n.i >= w.cut THEN greatest(w.cut, {cutoff("n.")}) ELSE w.cut END AS cut
  FROM walk w JOIN lastb n ON n.stream_id = w.stream_id AND n.visit = w.visit + 1
)
SELECT w.stream_id, b.seq AS start_seq, c.seq AS end_seq,
       (SELECT list(x.seq ORDER BY x.pos) FROM ev x
         WHERE x.stream_id = w.stream_id AND x.s = 'b' AND x.pos >= w.i AND x.pos < w.j) AS loop_seqs,
       (SELECT string_agg(x.t, ' ' ORDER BY x.pos) FROM ev x
         WHERE x.stream_id = w.stream_id AND x.s = 'b' AND x.pos >= w.i AND x.pos < w.j) || ' ' || c.t AS text
FROM walk w
JOIN ev b ON b.stream_id = w.stream_id AND b.pos = w.i
JOIN ev c ON c.stream_id = w.stream_id AND c.pos = w.j
WHERE w.emitted
"""


GREEDY_NO_SKIP_SQL = _greedy_sql(lambda p: "-1")
GREEDY_SKIP_TO_NEXT_SQL = _greedy_sql(lambda p: f"{p}i + 1")
GREEDY_SKIP_PAST_LAST_SQL = _greedy_sql(lambda p: f"{p}j + 1")
GREEDY_SKIP_MATCH_SQL = _greedy_sql(lambda p: f"{p}i")
GREEDY_SKIP_TO_LAST_SQL = _greedy_sql(lambda p: f"{p}last_b")
