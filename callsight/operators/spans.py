"""The join of sentences with the spans that cover them, whatever the length of a span.

Ids are cut into small blocks, and a span meets a sentence in the block they share. To find the blocks that a
span covers, and hold sentences at all, it is cut into few aligned parts: small ones at
its ends, and eight times larger ones further inside, and so on. So a span costs a logarithm of its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 6  # ids in the smallest block, as a power of two
STEP_BITS = 3  # parts of one size in the next larger one


def _block(of: str) -> Column:
    return F.shiftright(of, BLOCK_BITS)


def _all_from(low: Column, high: Column) -> Column:
    return F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<bigint>"))


def spans_by_block(ids: DataFrame, spans: DataFrame) -> DataFrame:
    """``spans`` (docid, startsentenceid, endsentenceid, ...) once for each ``block`` that they touch.

    Only blocks with one of the ``ids`` (docid, sentenceid) count. A span that ends before it starts has none.
    """
    held = ids.select("docid", _block("sentenceid").alias("block")).distinct()
    ends = held.groupBy("docid").agg(F.min("block").alias("first"), F.max("block").alias("last"))
    # No part is larger than the stretch of blocks in use.
    sizes = F.explode(F.sequence(F.lit(0), F.expr(f"int((length(bin(last - first + 1)) - 1) div {STEP_BITS})"))).alias("size")
    held = held.join(ends, "docid").select("docid", "block", sizes)
    held = held.withColumn("part", F.expr(f"shiftright(block, {STEP_BITS} * size)"))

    def aligned(size: str) -> tuple[Column, Column]:
        """First and last part of a size that lie wholly between the blocks low and high."""
        bits = f"{STEP_BITS} * ({size})"
        return F.expr(f"-shiftright(-low, {bits})"), F.expr(f"shiftright(high + 1, {bits}) - 1")

    cut = (
        spans.where("startsentenceid <= endsentenceid").join(ends, "docid")
        .withColumn("low", F.greatest("first", _block("startsentenceid")))
        .withColumn("high", F.least("last", _block("endsentenceid")))
        .where("low <= high").select(*spans.columns, "low", "high", sizes)
    )
    (low, high), (inner_low, inner_high) = aligned("size"), aligned("size + 1")
    parts = F.when(inner_low <= inner_high, F.concat(
        _all_from(low, F.shiftleft(inner_low, STEP_BITS) - 1), _all_from(F.shiftleft(inner_high + 1, STEP_BITS), high),
    )).otherwise(_all_from(low, high))
    return cut.select(*spans.columns, "size", F.explode(parts).alias("part")).join(held, ["docid", "size", "part"]).drop("size", "part")


def covering_spans(sentences: DataFrame, spans: DataFrame, how: str = "left") -> DataFrame:
    """Every row of ``sentences`` with each span of its call whose [start, end] holds its id.

    Columns of a span other than docid and its bounds come back prefixed ``t_``; they are null for
    a sentence that no span covers. Sentences of a very long call are spread over its blocks.
    """
    payload = [c for c in spans.columns if c not in ("docid", "startsentenceid", "endsentenceid")]
    named = spans.select("docid", "startsentenceid", "endsentenceid", *[F.col(c).alias(f"t_{c}") for c in payload])
    placed = spans_by_block(sentences, named)
    left = sentences.withColumn("block", _block("sentenceid"))
    cond = [left[k] == placed[k] for k in ("docid", "block")] + [
        left["sentenceid"] >= placed["startsentenceid"], left["sentenceid"] <= placed["endsentenceid"]]
    return left.join(placed, cond, how).select(*[left[c] for c in sentences.columns], *[placed[f"t_{c}"] for c in payload])
