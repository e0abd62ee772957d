"""Removal of lines that an earlier document already holds.

Boilerplate (menus, licence lines, signatures) repeats across documents line by line. Every line is
reduced to a 128-bit hash of its key; the hashes are range-partitioned, sorted by document and
position, and streamed, so the first document of each key is seen first and later ones are marked.
The result is one compressed keep bitmap per document, not text.

Defined results for odd input: a null or empty text is one empty line and is kept; rows without a
document id neither lose lines nor make others lose them; rows that repeat a document id count as
the same document, each losing the lines of its own text; an empty table gives an empty table;
other columns of the documents may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardmart.llm.staging import staged

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LINES_PER_WORD = 64
#: Keys that may be spread over several partitions; each is looked up by a broadcast of as many rows.
MAX_HOT_KEYS = 256
HOT_SLICES = 61


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    plain = F.octet_length(bare) == F.length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _version(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _hot_keys(lines: DataFrame) -> list[int]:
    """Keys that hold more than a fair share of a partition, at most ``MAX_HOT_KEYS`` of them."""
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = lines.count()
    share = max(total // (2 * max(partitions, 1)), total // MAX_HOT_KEYS, 1000)
    heavy = lines.groupBy("h1").count().where(F.col("count") > share).select("h1")
    return [r.h1 for r in heavy.limit(MAX_HOT_KEYS).collect()]


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """Keep bitmaps of the documents that lose at least one line.

    Columns: ``id``, ``version`` (hash of the text the bitmap belongs to), ``words`` (numbers of
    the 64-line words that are not all kept, ascending) and ``bits`` (their keep bits, lowest bit
    first). Words left out, and documents left out, keep every line.
    """
    lines = (
        docs.select(F.col(id_col).alias("id"), _version(F.col(text_col)).alias("version"), _lines(F.col(text_col)).alias("lines"))
        .where(F.col("id").isNotNull())
        .select("id", "version", F.posexplode("lines").alias("pos", "line"))
        .select("id", "version", "pos", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        .select("id", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    lines = staged(lines, "line-hashes")

    # A key that holds a large part of all lines is dealt out in slices of documents; its first
    # document overall is then looked up among at most MAX_HOT_KEYS rows.
    hot = _hot_keys(lines)
    is_hot = F.col("h1").isin(hot) if hot else F.lit(False)
    slice_ = F.when(is_hot, F.pmod(F.xxhash64("id"), F.lit(HOT_SLICES))).otherwise(F.lit(0))
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    streamed = (
        lines.withColumn("slice", slice_)
        .repartitionByRange(partitions, "h1", "h2", "slice")
        .sortWithinPartitions("h1", "h2", "slice", "id", "pos")
        .withColumn("first_id", F.first("id").over(Window.partitionBy("h1", "h2", "slice").orderBy("id", "pos")))
    )
    if hot:
        firsts = lines.where(is_hot).groupBy("h1", "h2").agg(F.min("id").alias("hot_first"))
        streamed = streamed.join(F.broadcast(firsts), ["h1", "h2"], "left").withColumn("first_id", F.coalesce("hot_first", "first_id"))

    bit = F.expr(f"shiftleft(1L, cast(pos % {LINES_PER_WORD} as int))")
    return (
        streamed.where(F.col("id") > F.col("first_id"))
        .groupBy("id", "version", (F.col("pos") / LINES_PER_WORD).cast("int").alias("word"))
        .agg(F.bit_or(bit).alias("dropped"))
        .groupBy("id", "version")
        .agg(F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("dropped").alias("bits")))).alias("found"))
        .select("id", "version", F.col("found.word").alias("words"), F.col("found.bits").alias("bits"))
    )


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """Apply the keep bitmaps: columns ``document`` (the input row), ``kept_text``, ``n_lines``, ``n_dropped``."""
    bitmaps = keep_bitmaps(docs, id_col, text_col, min_chars)
    rows = docs.select(F.struct("*").alias("document"), F.col(id_col).alias("id"), _version(F.col(text_col)).alias("version"), F.coalesce(F.col(text_col), F.lit("")).alias("own_text"))
    joined = rows.join(bitmaps.hint("shuffle_hash"), ["id", "version"], "left").withColumn("keep", F.map_from_arrays("words", "bits"))

    def kept(line: Column, pos: Column) -> Column:
        bits = F.coalesce(F.try_element_at("keep", (pos / LINES_PER_WORD).cast("int")), F.lit(-1).cast("long"))
        return F.getbit(bits, pos % LINES_PER_WORD) == 1

    n_lines = F.length("own_text") - F.length(F.replace("own_text", F.lit("\n"), F.lit(""))) + 1
    dropped = F.aggregate("bits", F.lit(0), lambda n, bits: n + LINES_PER_WORD - F.bit_count(bits))
    return joined.select(
        "document",
        F.when(F.col("keep").isNull(), F.col("own_text")).otherwise(F.array_join(F.filter(_lines(F.col("own_text")), kept), "\n")).alias("kept_text"),
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(dropped, F.lit(0)).cast("long").alias("n_dropped"),
    )


def with_lines_dropped(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """The documents in their own columns, with repeated lines taken out; a null text stays null."""
    done = dedup_lines(docs, id_col, text_col, min_chars)
    text = F.when(F.col("document")[text_col].isNotNull(), F.col("kept_text"))
    return done.select(*[(text if c == text_col else F.col("document")[c]).alias(c) for c in docs.columns])
