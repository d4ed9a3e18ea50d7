"""Mixing sources to target weights, to the word.

Every source gets a share of the mix by its weight. A source too small for its
share is repeated, up to a limit, and what it can't give is shared out among
the others. Which documents fill a share is decided by a hash of their id: in
that random order, each source's words are summed up and cut where its budget
ends. The same table always gives the same mix.

The order is dealt out in ranges of the hash, so a source with a large part of
all documents is summed in many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.operators.ids import dense_ids
from pedalflow.tables import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
#: A table of sources is sent to every executor up to so many rows.
BROADCAST_ROWS = 10_000


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``place, source, source_size, target`` of each source, from ``source, size`` rows.

    Sources in ascending order, null last, take the weights in turn and share
    the sum of all sizes. No target exceeds ``max_epochs`` times its source's
    size; the excess is shared by weight among the rest until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = reliable_checkpoint(totals.orderBy(F.col("source").asc_nulls_last()))
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = reliable_checkpoint(
        dense_ids(ordered, after=-1, name="place").select("*", turn.alias("weight"), (F.col("source_size") * max_epochs).alias("most"))
    )
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    per_weight, full = 0.0, -1
    while True:
        above = F.col("weight") * per_weight > F.col("most")
        taken, left, n = sources.agg(
            F.sum(F.when(above, F.col("most")).otherwise(0)), F.sum(F.when(above, 0).otherwise(F.col("weight"))), F.count_if(above)
        ).first()
        if n == full or not left:
            break
        per_weight, full = (total - taken) / left, n
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.lit(float(per_weight)))
    return sources.select("place", "source", "source_size", target.alias("target"))


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How many words the mix takes from each document.

    Returns ``doc_id, size, source, source_size, target, taken``: sizes are in
    words, a null or empty text has none. ``taken`` counts repeats: whole
    epochs of the source, and in the last one the documents up to the budget,
    of which the last is cut short. Taken words add up to the rounded target.
    """
    session = docs.sparkSession
    sizes = reliable_checkpoint(docs.select("doc_id", "source", word_count().alias("size")))
    targets = source_targets(sizes, weights, max_epochs)
    if targets.count() <= BROADCAST_ROWS:
        targets = F.broadcast(targets)
    bits = max(1, (4 * int(session.conf.get("spark.sql.shuffle.partitions"))).bit_length())
    key = F.xxhash64(F.lit("mix"), F.col("doc_id"))
    rows = (
        sizes.withColumnRenamed("source", "own")
        .join(targets, F.col("own").eqNullSafe(F.col("source")))
        .select("place", F.shiftrightunsigned(key, 64 - bits).alias("range"), key.alias("key"), "doc_id", "size", "source", "source_size", "target")
    )
    earlier = Window.partitionBy("place").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("place", "range").agg(F.sum("size").alias("in_range")).select("place", "range", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("place", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("offset") + F.coalesce(F.sum("size").over(within), F.lit(0))
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - whole * F.col("source_size")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    return rows.join(offsets, ["place", "range"]).select("doc_id", "size", "source", "source_size", "target", taken.cast("long").alias("taken"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a document stands as often as it is taken.

    The one document of each source at which its budget ends is cut short: it
    keeps its first words, separated by single blanks, and its ``n_chars``, if
    there is such a column, is counted anew. Rows that share a ``doc_id`` are
    taken alike; rows without one are left out, as are documents without words.
    All columns stay, whatever their names.
    """
    plan = mix_plan(docs.where(F.col("doc_id").isNotNull()), weights, max_epochs)
    plan = plan.where("taken > 0").groupBy("doc_id").agg(F.max("taken").alias("taken"), F.max("size").alias("size"))
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    taken = docs.select("doc_id", F.struct("*").alias("row")).join(plan, "doc_id").select("row", "taken", "size", F.explode(F.sequence(F.lit(1), copies)).alias("copy"))
    wanted = F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    text, cut = F.col("row")["text"], wanted < F.col("size")
    first = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), 1, wanted), " ")
    out = taken.select("row", cut.alias("cut"), F.when(cut, first).otherwise(text).alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        counted = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.col("cut"), counted).otherwise(F.col("row")["n_chars"])
    return out.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
