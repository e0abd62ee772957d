"""Joining documents whose sets of word n-grams are nearly the same.

The documents are the rows and the n-grams the columns of a sparse incidence matrix, and the product
of the matrix with itself holds the overlaps of all pairs. It is evaluated block by block, and only
where a link is still possible:

1. Documents with equal sets are one row.
2. Of each row, only the n-grams with the lowest hashes count at first, so many that two linked rows
   must share several of them. Blocks of columns count what each row shares with any other; rows that
   fall short of the bound that follows from their size are set aside.
3. For the remaining rows the full columns are counted. An n-gram that no other row has can't add to
   an overlap, so rows with too many of these go as well.
4. Rows that share one of their rarest n-grams are candidates. Each row is first held against the
   first row of its columns; this joins large groups of copies with one product per row. Products
   between the groups so found follow for every column that still holds several.

Overlaps are summed over blocks of columns, and a pair is given up once the columns left can't bring
it to its bound. No step emits all pairs within a group of copies.

Defined results for odd input: a document without words has an empty set and is linked with nothing;
with fewer words than an n-gram, the whole sequence is its only element; rows without an id keep a
null component; rows that repeat an id are one document; an empty table gives an empty table; other
columns may have any name. N-grams are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.llm.components import connected_components
from wardmart.llm.hashing import ODD, by_bucket, mixed, packed, unpacked, window_hashes
from wardmart.llm.staging import staged
from wardmart.session import broadcast_if_small

CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PARITY_WORDS = 8
PARITIES = [f"parity{i}" for i in range(PARITY_WORDS)]
SUMMARY = "id long, size long, set_id long, bucket int, block binary"


def incidence(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text: text numbers, ascending, and hashes, ascending in a text."""
    data = np.frombuffer(b" ".join(texts).lower() + b" ", "uint8")
    ends_of_text = np.cumsum(np.fromiter(map(len, texts), "int64", len(texts)) + 1)
    blank = WHITE[data]
    edges = np.flatnonzero(np.diff(blank, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, "int64"), np.empty(0, "uint64")
    sizes = ends - starts
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(int(sizes.max()) + 1, ODD))
        at = np.flatnonzero(~blank)
        first = np.cumsum(sizes) - sizes
        word = mixed(np.add.reduceat((data[at].astype("uint64") + np.uint64(1)) * powers[at - np.repeat(starts, sizes)], first))
        text = np.searchsorted(ends_of_text, starts, "right")
        grams, owner = np.empty(0, "uint64"), np.empty(0, "int64")
        if len(word) >= words:
            whole = text[: len(text) - words + 1] == text[words - 1 :]
            grams, owner = window_hashes(word, words)[whole], text[: len(text) - words + 1][whole]
        numbers, begins, counts = np.unique(text, return_index=True, return_counts=True)
        few = [(n, window_hashes(word[b : b + c], c)[0]) for n, b, c in zip(numbers, begins, counts) if c < words]
    if few:
        owner = np.concatenate([owner, np.array([n for n, _ in few])])
        grams = np.concatenate([grams, np.array([g for _, g in few], "uint64")])
    order = np.lexsort([grams, owner])
    owner, grams = owner[order], grams[order]
    new = np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(grams) != 0)]) if len(owner) else np.empty(0, bool)
    return owner[new], grams[new]


def _chunks(batches: Iterator[pd.DataFrame], *columns: str) -> Iterator[tuple]:
    """Lists of the columns' values, with about ``CHUNK_BYTES`` of the last column's in each."""
    for batch in batches:
        rows, size = [], 0
        for row in zip(*(batch[c].tolist() for c in columns)):
            rows.append(row)
            size += len(row[-1])
            if size >= CHUNK_BYTES:
                yield tuple(zip(*rows))
                rows, size = [], 0
        if rows:
            yield tuple(zip(*rows))


def _per_row(owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows that occur, where they begin and how long they are."""
    begins = np.flatnonzero(np.concatenate([[True], np.diff(owner) != 0])) if len(owner) else np.empty(0, "int64")
    return owner[begins], begins, np.diff(np.append(begins, len(owner)))


def _set_ids(grams: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash for each set of n-grams."""
    with np.errstate(over="ignore"):
        return mixed(np.add.reduceat(mixed(grams ^ ODD), begins) + sizes.astype("uint64")).view("int64") if len(begins) else np.empty(0, "int64")


def parities(grams: np.ndarray) -> list[int]:
    """For each of 512 classes of n-grams, whether a row holds an odd number of them, as 64-bit words.

    Two rows differ in at least as many n-grams as their parities do in bits.
    """
    odd = np.bincount((grams >> np.uint64(40)).astype("int64") % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype("uint8")).view("int64").tolist()


def _least(size, percent: int):
    """The overlap that a row of this size needs with any other."""
    return -(-percent * size // 100)


def _extra(size):
    """How many n-grams beyond the first a prefix holds in reserve."""
    return np.maximum(1, size // 10)


def _count_columns(blocks: list[bytes]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The distinct entries of a block of columns, and in how many rows each entry's column occurs."""
    parts = [unpacked(b) for b in blocks]
    entries = {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}
    order = np.lexsort([entries["set_id"], entries["rest"]])
    entries = {k: v[order] for k, v in entries.items()}
    new = np.concatenate([[True], (np.diff(entries["rest"]) != 0) | (np.diff(entries["set_id"]) != 0)])
    entries = {k: v[new] for k, v in entries.items()}
    _, _, sizes = _per_row(entries["rest"])
    return entries, np.repeat(sizes, sizes)


def overlap(a: np.ndarray, b: np.ndarray, least: int, blocks: int = 8) -> int:
    """How many sorted hashes two rows share, or -1 once ``least`` is out of reach."""
    if min(len(a), len(b)) < least:
        return -1
    edges = np.linspace(0, float(2**64), blocks + 1)[1:-1].astype("uint64")
    cuts_a, cuts_b = ([0, *np.searchsorted(x, edges).tolist(), len(x)] for x in (a, b))
    shared = 0
    for i in range(blocks):
        shared += len(np.intersect1d(a[cuts_a[i] : cuts_a[i + 1]], b[cuts_b[i] : cuts_b[i + 1]], assume_unique=True))
        if shared + min(len(a) - cuts_a[i + 1], len(b) - cuts_b[i + 1]) < least:
            return -1
    return shared


def _linked(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of set ids whose Jaccard similarity is at least ``percent`` / 100."""

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            good = []
            for size_a, size_b, mine, theirs in zip(batch["size_a"], batch["size_b"], batch["row_a"], batch["row_b"]):
                least = -(-percent * (size_a + size_b) // (100 + percent))
                good.append(overlap(np.frombuffer(mine, "uint64"), np.frombuffer(theirs, "uint64"), least) >= least)
            yield batch.loc[good, ["a", "b"]]

    sides = [rows.select(F.col("set_id").alias(x), F.col("size").alias(f"size_{x}"), F.col("row").alias(f"row_{x}")) for x in "ab"]
    near = F.expr(f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
    return pairs.join(sides[0], "a").join(sides[1], "b").where(near).mapInPandas(multiply, "a long, b long")


def link_sets(docs: DataFrame, words: int = 5, percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """Links between documents (``a``, ``b``), and the documents' ``id``, ``size`` and ``set_id``.

    ``docs`` has the columns ``id`` and ``data``, the text in bytes. Documents with equal sets are
    linked to the first of them.
    """
    total = docs.select(F.sum(F.octet_length("data"))).first()[0] or 0
    buckets = max(1, math.ceil(total / BUCKET_BYTES))

    def dealt(grams: np.ndarray, **columns: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Postings by block of columns."""
        for bucket, at in by_bucket((grams % np.uint64(buckets)).astype("int64")):
            yield bucket, packed(rest=(grams[at] // np.uint64(buckets)).astype("uint32"), **{k: v[at] for k, v in columns.items()})

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, texts in _chunks(batches, "id", "data"):
            owner, grams = incidence(list(texts), words)
            present, begins, counts = _per_row(owner)
            sizes, set_ids = np.zeros(len(ids), "int64"), np.zeros(len(ids), "int64")
            sizes[present], set_ids[present] = counts, _set_ids(grams, begins, counts)
            place = np.arange(len(owner)) - np.repeat(begins, counts)
            head = place < np.repeat(counts - _least(counts, percent) + _extra(counts), counts)
            yield pd.DataFrame({"id": ids, "size": sizes, "set_id": set_ids, "bucket": None, "block": None})
            blocks = list(dealt(grams[head], set_id=set_ids[owner[head]]))
            yield pd.DataFrame({"id": None, "size": None, "set_id": None, "bucket": [b for b, _ in blocks], "block": [b for _, b in blocks]})

    def count_shared(group: pd.DataFrame) -> pd.DataFrame:
        entries, counts = _count_columns(group["block"].tolist())
        set_ids, shared = np.unique(entries["set_id"][counts > 1], return_counts=True)
        return pd.DataFrame({"set_id": set_ids, "shared": shared})

    summary = staged(docs.mapInPandas(summarise, SUMMARY), "ngram-summary")
    sets = summary.where("bucket is null").select("id", "size", "set_id")
    firsts = sets.where("size > 0 and id is not null").groupBy("set_id", "size").agg(F.min("id").alias("first_id"))
    shared = summary.where("bucket is not null").select("bucket", "block").groupBy("bucket").applyInPandas(count_shared, "set_id long, shared long")
    # A partner has at least percent of the size, and the two share as many as the smaller reserve.
    reserve = F.greatest(F.lit(1), F.floor(F.ceil(F.col("size") * percent / 100) / 10))
    possible = staged(firsts.join(shared.groupBy("set_id").agg(F.sum("shared").alias("shared")), "set_id").where(F.col("shared") >= reserve).select("set_id", "first_id"), "possible-rows")

    def full_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for wanted, texts in _chunks(batches, "set_id", "data"):
            owner, grams = incidence(list(texts), words)
            present, begins, counts = _per_row(owner)
            found = _set_ids(grams, begins, counts)
            rows = [(s, c, grams[b : b + c].tobytes(), *parities(grams[b : b + c])) for t, b, c, s in zip(present, begins, counts, found) if s == wanted[t]]
            yield pd.DataFrame(rows, columns=["set_id", "size", "row", *PARITIES])

    chosen = docs.join(broadcast_if_small(possible.withColumnRenamed("first_id", "id")), "id")
    kept = ", ".join(["set_id long, size long, row binary", *(f"{p} long" for p in PARITIES)])
    rows = staged(chosen.mapInPandas(full_rows, kept).dropDuplicates(["set_id"]), "incidence-rows")

    def deal_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for set_ids, packed_rows in _chunks(batches, "set_id", "row"):
            grams = np.frombuffer(b"".join(packed_rows), "uint64")
            sizes = np.array([len(r) // 8 for r in packed_rows])
            set_ids = np.repeat(np.array(set_ids), sizes)
            yield pd.DataFrame(list(dealt(grams, set_id=set_ids, size=np.repeat(sizes, sizes))), columns=["bucket", "block"])

    def shared_columns(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        """The entries of columns with several rows, dealt out anew by row."""
        entries, counts = _count_columns(group["block"].tolist())
        entries |= {"column": entries.pop("rest").astype("int64") * buckets + key[0], "count": counts}
        entries = {k: v[counts > 1] for k, v in entries.items()}
        out = [(b, packed(**{k: v[at] for k, v in entries.items()})) for b, at in by_bucket(entries["set_id"] % buckets)]
        return pd.DataFrame(out, columns=["bucket", "block"])

    def rarest(group: pd.DataFrame) -> pd.DataFrame:
        """The prefix of each row: its rarest columns, of which two linked rows share at least one."""
        parts = [unpacked(b) for b in group["block"]]
        set_id, size, column, count = (np.concatenate([p[k] for p in parts]) for k in ("set_id", "size", "column", "count"))
        order = np.lexsort([column, count, set_id])
        set_id, size, column = set_id[order], size[order], column[order]
        _, begins, held = _per_row(set_id)
        # Columns of this row alone come first; they take up places but can't be shared.
        place = np.arange(len(set_id)) - np.repeat(begins, held) + size - np.repeat(held, held)
        prefix = place <= size - _least(size, percent)
        return pd.DataFrame({"set_id": set_id, "column": column, "after": size - place, "size": size})[prefix]

    by_column = rows.select("set_id", "row").mapInPandas(deal_rows, "bucket int, block binary").groupBy("bucket")
    by_row = by_column.applyInPandas(shared_columns, "bucket int, block binary").groupBy("bucket")
    postings = staged(by_row.applyInPandas(rarest, "set_id long, column long, after long, size long"), "rare-postings")

    # Each row against the first row of its columns, the one it shares most columns with.
    heads = postings.groupBy("column").agg(F.min("set_id").alias("head"))
    stars = postings.join(heads, "column").where("set_id != head").groupBy("set_id", "head").count()
    stars = stars.groupBy("set_id").agg(F.max_by("head", F.struct("count", "head")).alias("b")).select(F.col("set_id").alias("a"), "b")
    stars = staged(_linked(stars, rows, percent), "star-links")
    group = F.coalesce("component", "set_id").alias("group")
    grouped = postings.join(connected_components(stars).withColumnRenamed("id", "set_id"), "set_id", "left").select("column", "set_id", "after", "size", group)

    # Products between groups: the members outside a column's largest group against all others.
    largest = grouped.groupBy("column", "group").count().groupBy("column").agg(F.max_by("group", F.struct("count", "group")).alias("largest"), F.count("*").alias("groups"))
    mixed_columns = grouped.join(largest.where("groups > 1"), "column").join(rows.select("set_id", *PARITIES), "set_id")
    mixed_columns = staged(mixed_columns, "mixed-columns")
    # No more can be shared than the columns from this one on, which must reach the pair's bound; and
    # the rows differ in as many columns at least as their parities do, which must stay within it.
    side = lambda x: [F.col(c).alias(f"{c}_{x}") for c in ("group", "after", "size", *PARITIES)]
    minor = mixed_columns.where(F.col("group") != F.col("largest")).select("column", F.col("set_id").alias("a"), *side("a"))
    others = mixed_columns.select("column", F.col("set_id").alias("b"), (F.col("group") == F.col("largest")).alias("main"), *side("b"))
    reach = f"{100 + percent} * least(after_a, after_b) >= {percent} * (size_a + size_b)"
    apart = " + ".join(f"bit_count({p}_a ^ {p}_b)" for p in PARITIES)
    near = f"{100 + percent} * ({apart}) <= {100 - percent} * (size_a + size_b)"
    pairs = minor.join(others, "column").where(f"group_a != group_b and (main or a < b) and {reach} and {near}").select("a", "b").distinct()
    links = stars.union(_linked(pairs, rows, percent))

    first = firsts.select("set_id", "first_id")
    of_sets = links.join(first.toDF("a", "first_a"), "a").join(first.toDF("b", "first_b"), "b").select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))
    equal = sets.where("size > 0 and id is not null").join(first, "set_id").where("id != first_id").select(F.col("id").alias("a"), F.col("first_id").alias("b"))
    return of_sets.union(equal), sets


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``size`` (distinct n-grams) and ``component`` (the smallest id in reach) of every document."""
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("data"))
    links, sets = link_sets(own, words, percent)
    found = sets.join(connected_components(links), "id", "left")
    return found.select("id", "size", F.coalesce("component", "id").alias("component"))


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that can reach a smaller id; of equal rows with one id, one stays."""
    found = near_duplicates(docs, words, percent, id_col, text_col).where("component < id").select(F.col("id").alias(id_col)).distinct()
    return docs.join(found, id_col, "left_anti").select(docs.columns)
