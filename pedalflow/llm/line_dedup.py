"""Removal of lines that an earlier line already says, word for word or but for one word.

Lines are compared through deletion neighbourhoods: a line stands for itself
and for every version of it with one word taken out, each as a hashed key. Two
lines within one edited word of each other share a version. Keys that are quick
to make, but blind to some changes of word order, find the lines that may share
one; their versions are then told apart by all their words in order, and the
earliest line of each is compared with the others word by word.

A long line has many such versions, so they are only made for lines that can
have a partner. One edited word leaves either the first or the last words of a
line as they are; lines that share neither with any other line are done.

A key's group is never paired all with all, and everything is expressed in
Spark's own functions. Lines are compared by their words, so indentation and the
width of gaps make no difference.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.tables import reliable_checkpoint

#: Lines with fewer words and fewer characters than this are left alone. Scripts
#: without blanks, links and encoded data have long lines of one word.
MIN_WORDS, MIN_CHARS = 3, 20
#: From this length on, one word may differ.
EDIT_WORDS = 10

_LOW = (1 << 31) - 1


def text_hash() -> Column:
    """Tells apart different texts that share a ``doc_id``."""
    return F.xxhash64("text").alias("text_hash")


def split_lines() -> Column:
    """The lines of ``text``, each gap between words as one blank; a line may have one more at either end."""
    wide = reduce(Column.__or__, (F.contains("text", F.lit(gap)) for gap in ("  ", "\t", "\v", "\f", "\r")))
    return F.split(F.when(wide, F.regexp_replace("text", r"[\x20\x09\x0B-\x0D]+", " ")).otherwise(F.col("text")), "\n")


def text_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, line_no, line, hash, n`` of every line: its words with single blanks between, and their number ``n``."""
    lines = docs.where("doc_id is not null").select("doc_id", text_hash(), F.posexplode(split_lines()).alias("line_no", "line"))
    lines = lines.withColumn("line", F.trim("line"))
    blanks = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit("")))
    return lines.select("*", F.xxhash64("line").alias("hash"), F.when(F.col("line") == "", 0).otherwise(blanks + 1).alias("n"))


def end_keys(lines: DataFrame) -> DataFrame:
    """Keys of each longer line's first and last words: ``key, hash, doc_id, text_hash, line_no``.

    Their number m is a power of two of at most half the line's words, so that
    a line and the same with one word more nearly always have the same m. At a
    power of two the line also has the keys of the next shorter ones.
    """
    bits = F.length(F.bin("n"))
    sized = lines.where(F.col("n") >= EDIT_WORDS).withColumn("m", F.pow(2.0, bits - 2).cast("int"))
    ends = lambda m: [
        F.xxhash64(m, F.lit(side), F.expr(f"substring_index(line, ' ', {sign}({sql}))"))
        for m, sql in [m]
        for side, sign in ((0, ""), (1, "-"))
    ]
    now, before = ends((F.col("m"), "m")), ends(((F.col("m") / 2).cast("int"), "cast(m / 2 as int)"))
    keys = F.when(F.col("n") == 2 * F.col("m"), F.array(*now, *before)).otherwise(F.array(*now))
    return sized.select(F.explode(keys).alias("key"), "hash", "doc_id", "text_hash", "line_no")


def candidates(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Longer lines whose first or last words another line has too, each once, at its first place.

    Returns ``hash, at, words``, where ``at`` is the place ``doc_id, text_hash, line_no``.
    """
    keys = end_keys(lines)
    shared = keys.groupBy("key").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low < high")
    found = keys.join(reliable_checkpoint(shared.select("key")), "key")
    places = found.groupBy("hash").agg(F.min(F.struct("doc_id", "text_hash", "line_no")).alias("at"))
    by_doc = places.groupBy("at.doc_id", "at.text_hash").agg(F.collect_list(F.struct("at.line_no", "hash")).alias("wanted"))
    texts = docs.select("doc_id", text_hash(), "text").join(by_doc, ["doc_id", "text_hash"]).select("doc_id", "text_hash", split_lines().alias("lines"), "wanted")
    one = texts.select("doc_id", "text_hash", "lines", F.explode("wanted").alias("w"))
    return one.select(
        F.col("w.hash").alias("hash"),
        F.struct("doc_id", "text_hash", F.col("w.line_no").alias("line_no")).alias("at"),
        F.split(F.trim(F.get("lines", F.col("w.line_no"))), " ").alias("words"),
    ).dropDuplicates(["hash"])


def deletion_keys(lines: DataFrame) -> DataFrame:
    """Quick keys of each line's versions: ``key, out, hash``.

    A version is hashed as the sum over its neighbouring words, so taking out a
    word changes three terms. ``out`` is 0 for the line itself. A version
    without word i has two keys: with ``out`` -i it meets lines in which that
    word is another one, with ``out`` i it meets the line that has no such word.
    """
    low, high = (lambda x: x.bitwiseAND(_LOW)), (lambda x: F.shiftrightunsigned(x, 33))
    total = lambda terms, part: F.aggregate(terms, F.lit(0).cast("long"), lambda s, x: s + part(x))
    padded = lines.withColumn("n", F.size("words")).withColumn("w", F.concat(F.array(F.lit("")), "words", F.array(F.lit(""))))
    pair = lambda a, b: F.xxhash64(F.get("w", a), F.get("w", b))
    summed = padded.select(
        "hash", "n",
        F.transform(F.sequence(F.lit(0), F.col("n")), lambda i: pair(i, i + 1)).alias("next"),
        F.transform(F.sequence(F.lit(1), F.col("n")), lambda i: pair(i - 1, i + 1)).alias("over"),
    ).select("*", total("next", low).alias("low"), total("next", high).alias("high"))
    without = lambda part, name, i: F.col(name) - part(F.get("next", i - 1)) - part(F.get("next", i)) + part(F.get("over", i - 1))
    version = lambda i: F.struct(i.alias("i"), without(low, "low", i).alias("low"), without(high, "high", i).alias("high"))
    versions = summed.select("hash", "n", "low", "high", F.transform(F.sequence(F.lit(1), F.col("n")), version).alias("versions"))
    key = lambda n, slot, low, high: F.xxhash64(n, slot, low, high)
    entry = lambda out, key: F.struct(out.cast("int").alias("out"), key.alias("key"))
    entries = F.concat(
        F.array(entry(F.lit(0), key(F.col("n"), F.lit(0), F.col("low"), F.col("high")))),
        F.transform("versions", lambda v: entry(v["i"], key(F.col("n") - 1, F.lit(0), v["low"], v["high"]))),
        F.transform("versions", lambda v: entry(-v["i"], key(F.col("n") - 1, v["i"], v["low"], v["high"]))),
    )
    return versions.select("hash", F.explode(entries).alias("e")).select("e.key", "e.out", "hash")


def one_word_apart(a: Column, b: Column) -> Column:
    """Whether two arrays of words differ by one word changed, added or left out, at most."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    at = F.array_position(same, F.lit(False)).cast("int")
    rest = lambda words, start: F.slice(words, start, F.greatest(F.size(words) - start + 1, F.lit(0)))
    return (
        F.when(at == 0, True)
        .when(F.size(a) == F.size(b), rest(a, at + 1) == rest(b, at + 1))
        .when(F.size(a) == F.size(b) + 1, rest(a, at + 1) == rest(b, at))
        .when(F.size(a) + 1 == F.size(b), rest(a, at) == rest(b, at + 1))
        .otherwise(False)
    )


def near_earlier(lines: DataFrame) -> DataFrame:
    """``hash`` of the lines, from candidates(), that differ by one word from an earlier one."""
    lines = reliable_checkpoint(lines)
    keys = deletion_keys(lines)
    # A line that repeats a word has equal versions of its own; only those of different lines count.
    shared = keys.groupBy("key").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low < high")
    met = keys.join(reliable_checkpoint(shared.select("key")), "key").select("hash", "out").join(lines, "hash")
    missing = F.abs("out")
    left = F.when(F.col("out") == 0, F.col("words")).otherwise(
        F.concat(F.slice("words", 1, F.greatest(missing - 1, F.lit(0))), F.slice("words", missing + 1, F.size("words")))
    )
    versions = reliable_checkpoint(met.select("hash", "at", "out", F.xxhash64(F.least("out", F.lit(0)), left).alias("version")))
    place, whole = F.struct("at", "hash"), F.col("out") == 0
    first = versions.groupBy("version").agg(F.min(F.when(whole, place)).alias("whole_first"), F.min(F.when(~whole, place)).alias("part_first"))
    other = F.when(F.col("out") > 0, F.col("whole_first")).otherwise(F.col("part_first"))
    pairs = versions.join(first, "version").select("hash", "at", other.alias("other")).where("other.at < at").select("hash", F.col("other.hash").alias("other")).distinct()
    words = lines.select("hash", "words")
    both = pairs.join(words, "hash").join(words.select(F.col("hash").alias("other"), F.col("words").alias("earlier")), "other")
    return both.where(one_word_apart(F.col("words"), F.col("earlier"))).select("hash").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, dropped``: the numbers of the lines that go, for documents that have any.

    Only lines that have a copy or a near one take part in the last steps, so
    blank and short lines, however common, are never shuffled.
    """
    lines = text_lines(docs)
    long_enough = lines.where((F.col("n") >= MIN_WORDS) | (F.char_length("line") >= MIN_CHARS))
    place = F.struct("doc_id", "text_hash", "line_no")
    copies = long_enough.groupBy("hash").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = near_earlier(candidates(docs, long_enough)).withColumn("near", F.lit(True))
    known = reliable_checkpoint(copies.drop("n").join(near, "hash", "full"))
    goes = F.coalesce("near", F.lit(False)) | F.coalesce(place > F.col("first"), F.lit(False))
    gone = long_enough.select("hash", "doc_id", "text_hash", "line_no").join(known, "hash").where(goes)
    return gone.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set("line_no")).alias("dropped"))


def line_verdicts(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_lines, dropped``: how many lines a document has, and the numbers, from 0, of those that go.

    A line goes if an earlier one, by ``doc_id`` and place in the text, has the same
    words or, from ten words on, differs by one word; whether that earlier line stays
    itself makes no difference. Lines under three words and 20 characters stay.
    Without a ``doc_id`` or text there is nothing to drop, and equal rows count once.
    Different texts with the same ``doc_id`` are documents of their own, in the
    order of ``text_hash``.
    """
    sizes = docs.select("doc_id", text_hash(), F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    none = F.array().cast("array<int>")
    joined = sizes.join(repeated_lines(docs), ["doc_id", "text_hash"], "left")
    return joined.select("doc_id", "text_hash", F.when(F.col("n_lines") < 0, 0).otherwise(F.col("n_lines")).alias("n_lines"), F.coalesce("dropped", none).alias("dropped"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with repeated lines cut from ``text``, and all their columns, whatever their names.

    ``n_chars``, if there is such a column, is counted anew. A document of
    which every line with a word goes, such as a later copy of another, goes
    altogether; documents that had no text stay.
    """
    rows = docs.select("doc_id", text_hash(), F.struct("*").alias("row"))
    judged = rows.join(repeated_lines(docs), ["doc_id", "text_hash"], "left")
    text, loses = F.col("row")["text"], F.col("dropped").isNotNull()
    lines = F.split(text, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
    kept = F.array_join(F.transform(left, lambda i: F.get(F.col("lines"), i)), "\n")
    out = judged.withColumn("lines", F.when(loses, lines)).select("row", loses.alias("loses"), F.when(loses, kept).otherwise(text).alias("text"))
    out = out.where(~F.col("loses") | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        counted = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.col("loses"), counted).otherwise(F.col("row")["n_chars"])
    return out.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
