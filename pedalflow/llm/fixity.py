"""Fixity audits of archived records: Merkle trees over the copies of WARC files.

Every record is hashed. Records of a file that begin in the same stretch of
bytes are hashed together in order of offset, stretches are joined into longer
ones, and so on up to one root for each file. Two copies of an archive are
compared from the roots down: only where a hash differs are the stretches
below it looked at, until the damaged records are left. Copies whose roots
agree cost one comparison a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.tables import reliable_checkpoint

#: Bytes of a file whose records are hashed together first.
STRETCH = 1 << 18
#: Stretches that are joined into one on each further level.
FANOUT = 16


def record_hashes(records: DataFrame) -> DataFrame:
    """``file, node, hash, record_id`` from ``file, offset, record, record_id``; the lowest level.

    A null record is hashed as an empty one. If a file lists an offset twice,
    the records there are hashed together, whatever their order.
    """
    digest = F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256)
    single = records.where("file is not null and offset is not null").select("file", F.col("offset").alias("node"), digest.alias("hash"), "record_id")
    return single.groupBy("file", "node").agg(
        F.array_join(F.array_sort(F.collect_list("hash")), "").alias("hash"), F.min("record_id").alias("record_id")
    )


def joined(level: DataFrame, width: int) -> DataFrame:
    """The level above: nodes of ``width`` positions, hashed from their parts in order."""
    parts = F.array_sort(F.collect_list(F.struct("node", "hash")))
    line = F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p["node"], p["hash"])), ",")
    return level.groupBy("file", F.floor(F.col("node") / width).alias("above")).agg(F.sha2(line, 256).alias("hash")).withColumnRenamed("above", "node")


def merkle_tree(records: DataFrame, levels: int) -> list[DataFrame]:
    """The levels of the trees of all files, records first; the last holds the roots."""
    tree = [reliable_checkpoint(record_hashes(records))]
    for i in range(levels):
        tree.append(reliable_checkpoint(joined(tree[-1], FANOUT if i else STRETCH)))
    return tree


def levels_for(*copies: DataFrame) -> int:
    """How many levels above the records join the longest file into one root."""
    last = max(c.agg(F.coalesce(F.max("offset"), F.lit(0))).first()[0] for c in copies)
    levels, nodes = 1, last // STRETCH + 1
    while nodes > 1:
        levels, nodes = levels + 1, -(-nodes // FANOUT)
    return levels


def audit(original: DataFrame, copy: DataFrame) -> DataFrame:
    """The records in which two copies of an archive differ: ``file, offset, record_id, state``.

    Both have ``file, offset, record, record_id``. ``state`` is ``changed``,
    ``missing`` (in the copy) or ``added`` (by it). Rows without a file or an
    offset are left out, since they have no place in a tree.
    """
    levels = levels_for(original, copy)
    trees = merkle_tree(original, levels), merkle_tree(copy, levels)
    suspects = None
    for i in range(levels, -1, -1):
        a, b = (t[i] for t in trees)
        if suspects is not None:
            width = FANOUT if i else STRETCH
            inside = suspects.select("file", F.col("node").alias("above"))
            a, b = (x.withColumn("above", F.floor(F.col("node") / width)).join(inside, ["file", "above"], "left_semi") for x in (a, b))
        named = ["record_id"] if i == 0 else []
        a = a.select("file", "node", F.col("hash").alias("ours"), *(F.col(c).alias("our_id") for c in named))
        b = b.select("file", "node", F.col("hash").alias("theirs"), *(F.col(c).alias("their_id") for c in named))
        suspects = reliable_checkpoint(a.join(b, ["file", "node"], "full").where(~F.col("ours").eqNullSafe(F.col("theirs"))))
    state = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added").otherwise("changed")
    return suspects.select("file", F.col("node").alias("offset"), F.coalesce("our_id", "their_id").alias("record_id"), state.alias("state"))
