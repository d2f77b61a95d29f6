"""Stream order operators: gap-free numbering, time fixing, gap audit.

A window partitioned by stream would put a whole stream on one task, and one
stream may hold a third of all rows.  Every operator here therefore works in
two levels:

1. rows are cut into *chunks*: the stream, an optional segment (the file), and
   ``position div CHUNK_POSITIONS``.  A chunk is bounded, and all work on rows
   (``row_number``, running maxima) is a window per chunk, spread over many
   tasks;
2. a small table with one row per chunk (counts, maxima) is prefix-summed per
   stream and joined back on the chunk key.  The big side is already
   hash-partitioned on that key, so the join moves only the small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.session import checkpoint_root

# line positions (or sequence numbers) per chunk
CHUNK_POSITIONS = 1 << 18


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint rows that two branches of a plan read.

    The chunk sizes and the rows they are joined back to both come from the
    same ranked rows; Spark would otherwise compute them (and every regex
    before them) twice.  The checkpoint goes to the session's shared
    checkpoint folder, keeps the hash partitioning, and cuts lineage, so a
    lost executor never recomputes the extraction.  Every frame checkpointed
    here follows a shuffle, so the job that writes the checkpoint reuses the
    shuffle output of the job that counted it instead of parsing again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _cols(cs):
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def with_chunk(df: DataFrame, pos_col: str, chunk_positions: int = CHUNK_POSITIONS) -> DataFrame:
    """Add ``_chunk = pos div chunk_positions``."""
    return df.withColumn("_chunk", F.expr(f"`{pos_col}` div {int(chunk_positions)}"))


def cluster_by_chunk(
    df: DataFrame, stream_keys: Sequence[str], segment_keys: Sequence[str], pos_col: str,
    chunk_positions: int = CHUNK_POSITIONS,
) -> DataFrame:
    """Hash-partition rows by chunk, so dedupe, numbering and the join back
    all reuse one shuffle."""
    df = with_chunk(df, pos_col, chunk_positions)
    return df.repartition(*stream_keys, *segment_keys, "_chunk")


def assign_sequence(
    df: DataFrame,
    stream_keys: Sequence[str],
    segment_keys: Sequence[str],
    segment_order: Sequence[Column | str],
    row_order: Sequence[Column | str],
    pos_col: str,
    start: DataFrame | None = None,
    out_col: str = "sequence",
    chunk_positions: int = CHUNK_POSITIONS,
    checkpoint_ranked: bool = True,
) -> DataFrame:
    """Number rows 1, 2, ... per stream (plus the stream's start) without gaps.

    Order is ``segment_order`` (over segment keys), then ``pos_col`` chunk,
    then ``row_order`` within the chunk; ``row_order`` must begin with
    ``pos_col``.  ``start`` has ``stream_keys`` and ``start`` (the number
    before the first); streams absent from it start after 0.  The result does
    not depend on partitioning.  ``checkpoint_ranked=False`` suits input that
    is itself read from a checkpoint: ranking it twice is then cheaper than
    writing it again.
    """
    if "_chunk" not in df.columns:
        df = with_chunk(df, pos_col, chunk_positions)
    part = [*stream_keys, *segment_keys, "_chunk"]
    ranked = df.withColumn("_rn", F.row_number().over(Window.partitionBy(*part).orderBy(*_cols(row_order))))
    if checkpoint_ranked:
        ranked = materialize(ranked)
    sizes = ranked.groupBy(*part).agg(F.max("_rn").alias("_n"))
    earlier = (
        Window.partitionBy(*stream_keys)
        .orderBy(*_cols(segment_order), F.col("_chunk"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("bigint"))
    if start is not None:
        offsets = offsets.join(start.select(*stream_keys, "start"), list(stream_keys), "left").withColumn(
            "_before", F.col("_before") + F.coalesce(F.col("start"), F.lit(0)).cast("bigint")
        ).drop("start")
    offsets = offsets.drop("_n")
    return (
        ranked.join(offsets, part)
        .withColumn(out_col, (F.col("_before") + F.col("_rn")).cast("bigint"))
        .drop("_rn", "_before", "_chunk")
    )


def fix_timestamps(
    df: DataFrame,
    stream_keys: Sequence[str],
    place_col: str,
    *,
    fix: bool = True,
    step_ns: int = 0,
    carry: DataFrame | None = None,
    chunk_positions: int = CHUNK_POSITIONS,
) -> DataFrame:
    """Flag times below the running maximum and, with ``fix``, move them up.

    Rows are ordered by ``place_col`` (a gap-free 0-based place ``i`` per
    stream).  ``regressed`` is ``ts_ns < max(ts_ns before)``;
    ``fixed_ts_ns = max_{j<=i}(ts_ns(j) + step_ns * (i - j))``, so step 0
    clamps to the running maximum and step 1 makes time strictly rise.
    ``carry`` (stream keys, ``carry_max_ts``, ``carry_max_v``) continues the
    maxima of rows seen before, where ``carry_max_v = max(ts_ns(j) - step*j)``.
    """
    step = int(step_ns)
    i = F.col(place_col)
    df = with_chunk(df, place_col, chunk_positions).withColumn("_v", F.col("ts_ns") - F.lit(step) * i)
    part = [*stream_keys, "_chunk"]
    w = Window.partitionBy(*part).orderBy(i)
    ranked = materialize(
        df.withColumn("_run_v", F.max("_v").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
            "_prev_ts", F.max("ts_ns").over(w.rowsBetween(Window.unboundedPreceding, -1))
        )
    )
    chunks = ranked.groupBy(*part).agg(F.max("_v").alias("_cv"), F.max("ts_ns").alias("_cts"))
    earlier = Window.partitionBy(*stream_keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        *part,
        F.max("_cv").over(earlier).alias("_pv"),
        F.max("_cts").over(earlier).alias("_pts"),
    )
    if carry is not None:
        chunks = chunks.join(carry, list(stream_keys), "left").select(
            *part,
            F.greatest("_pv", "carry_max_v").alias("_pv"),
            F.greatest("_pts", "carry_max_ts").alias("_pts"),
        )
    out = ranked.join(chunks, part)
    best_v = F.greatest(F.col("_run_v"), F.col("_pv"))
    before = F.greatest(F.col("_prev_ts"), F.col("_pts"))
    fixed = (best_v + F.lit(step) * i) if fix else F.col("ts_ns")
    return (
        out.withColumn("regressed", F.coalesce(F.col("ts_ns") < before, F.lit(False)))
        .withColumn("fixed_ts_ns", fixed.cast("bigint"))
        .drop("_v", "_run_v", "_prev_ts", "_pv", "_pts", "_chunk")
    )


def sequence_gaps(
    df: DataFrame, stream_keys: Sequence[str], seq_col: str = "sequence", chunk_positions: int = CHUNK_POSITIONS
) -> DataFrame:
    """Gaps between consecutive distinct sequences of each stream.

    Gaps inside a chunk come from a ``lead`` per chunk; gaps across chunks
    from the small per-chunk min/max table, so nothing joins back.
    """
    distinct = with_chunk(df.select(*stream_keys, seq_col).distinct(), seq_col, chunk_positions)
    part = [*stream_keys, "_chunk"]
    nxt = F.lead(seq_col).over(Window.partitionBy(*part).orderBy(seq_col))
    inner = distinct.select(*stream_keys, F.col(seq_col).alias("after_sequence"), nxt.alias("next_sequence"))
    inner = inner.where(F.col("next_sequence") > F.col("after_sequence") + 1)
    chunks = distinct.groupBy(*part).agg(F.min(seq_col).alias("_lo"), F.max(seq_col).alias("_hi"))
    across = chunks.select(
        *stream_keys,
        F.col("_hi").alias("after_sequence"),
        F.lead("_lo").over(Window.partitionBy(*stream_keys).orderBy("_chunk")).alias("next_sequence"),
    ).where(F.col("next_sequence") > F.col("after_sequence") + 1)
    return inner.unionByName(across).withColumn(
        "missing", F.col("next_sequence") - F.col("after_sequence") - 1
    )
