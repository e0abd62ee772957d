"""Removal of passages that an earlier document already holds, to the byte.

A repeat is found in two steps. First, every window of ``width`` bytes names an anchor: the place
inside it with the smallest hash of ``GRAM`` bytes. Equal windows name equal anchors, so only the
surroundings of anchors that occur in several documents need a closer look. Then the surroundings of
the anchors in one hash bucket form an enhanced suffix array; a stack scan over its common-prefix
intervals yields the maximal repeats (those whose occurrences differ in the byte before) with all
their occurrences. Each occurrence outside the earliest document is removed.

Buckets are sized from the corpus, equal surroundings are merged before sorting, and the documents
are shuffled once by id. What a bucket finds goes back to the documents in packed blocks, one for each
home, a group of documents of about a bucket's size.

Defined results for odd input: a null or empty text has no bytes; rows without an id are neither cut
nor a reason to cut; rows that repeat an id count as one document and are not cut for each other; a
removed span can end inside a character, so the remaining text is binary; an empty table gives an
empty table; other columns may have any name.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.llm.hashing import by_bucket, leftmost_minima, packed, unpacked, window_hashes

GRAM = 16
BUCKET_BYTES = 8 << 20
CHUNK_BYTES = 2 << 20
BLOCKS = "bucket int, block binary"
HOMES = "home int, block binary"


def anchors(texts: list[bytes], width: int) -> dict[str, np.ndarray]:
    """The anchors of the texts: text number ``doc``, hash, first window ``start`` and window count."""
    data = np.frombuffer(b"".join(texts), "uint8")
    sizes = np.fromiter(map(len, texts), "int64", len(texts))
    ends = np.cumsum(sizes)
    none = np.empty(0, "int64")
    if len(data) < width:
        return {"doc": none, "hash": none.astype("uint64"), "start": none, "count": none}
    hashes = window_hashes(data, GRAM)
    owner = leftmost_minima(hashes, width - GRAM + 1)
    inside = np.ones(len(owner), bool)
    for start, end in zip((ends - sizes).tolist(), ends.tolist()):
        inside[max(start, end - width + 1) : end] = False
    windows = np.flatnonzero(inside)
    smallest = hashes[owner[windows]]
    # In a run of one character each window has an anchor of its own, all with one hash; as many as one anchor can serve are taken together.
    new = np.flatnonzero(np.concatenate([[True], (smallest[1:] != smallest[:-1]) | (np.diff(windows) > 1)])) if len(windows) else none
    along = np.arange(len(windows)) - np.repeat(new, np.diff(np.append(new, len(windows))))
    first = np.flatnonzero(along % (width - GRAM + 1) == 0)
    doc = np.searchsorted(ends, windows[first], "right")
    return {"doc": doc, "hash": smallest[first], "start": windows[first] - (ends - sizes)[doc], "count": np.diff(np.append(first, len(windows)))}


def _chunks(ids: list[int], versions: list[int], texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_BYTES or i == len(texts) - 1:
            yield np.array(ids[start : i + 1]), np.array(versions[start : i + 1]), texts[start : i + 1]
            start, size = i + 1, 0


def pack_anchors(ids: np.ndarray, versions: np.ndarray, found: dict[str, np.ndarray], rest: np.ndarray, at: np.ndarray) -> bytes:
    """The anchors at the given places as a block; documents once each, starts as steps."""
    doc = found["doc"][at]
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    return packed(
        rest=rest[at], count=found["count"][at].astype("uint16"), step=np.diff(found["start"][at], prepend=0),
        doc_id=ids[doc[first]], version=versions[doc[first]], anchors=np.diff(np.append(first, len(doc))),
    )


def pack_by_home(homes: int, ids: np.ndarray, versions: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """One block for each home of documents; each document is named once, before its values."""
    order = np.lexsort([versions, ids])
    ids, versions = ids[order], versions[order]
    out = []
    for home, at in by_bucket((ids ^ versions) % homes):
        first = first_of_document(ids[at], versions[at])
        named = {"doc_id": ids[at[first]], "version": versions[at[first]], "values": np.diff(np.append(first, len(at)))}
        out.append((home, packed(**named, **{k: v[order[at]] for k, v in columns.items()})))
    return pd.DataFrame(out, columns=["home", "block"])


def first_of_document(ids: np.ndarray, versions: np.ndarray) -> np.ndarray:
    """Where each document begins in rows sorted by document."""
    return np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (versions[1:] != versions[:-1])])[: len(ids)])


def unpack_home(blocks: list[bytes], *columns: str) -> list[np.ndarray]:
    """Document ids, versions and the named columns of the blocks of one home."""
    parts = [unpacked(b) for b in blocks]
    owners = [np.concatenate([np.repeat(p[k], p["values"]) for p in parts]) for k in ("doc_id", "version")]
    return [*owners, *(np.concatenate([p[k] for p in parts]) for k in columns)]


def common_anchors(blocks: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, versions and places of the anchors of one bucket that occur in at least two documents."""
    parts = [unpacked(b) for b in blocks]
    doc_id, version = (np.concatenate([np.repeat(p[k], p["anchors"]) for p in parts]) for k in ("doc_id", "version"))
    rest = np.concatenate([p["rest"] for p in parts])
    place = np.concatenate([np.cumsum(p["step"]) << 16 | p["count"] for p in parts])
    order = np.argsort(rest, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(rest[order]) != 0]))
    ids = doc_id[order]
    shared = np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)
    at = order[np.repeat(shared, np.diff(np.append(starts, len(ids))))]
    return doc_id[at], version[at], place[at]


def anchors_by_document(blocks: list[bytes]) -> pd.DataFrame:
    """One row for each document of a home: its common anchors with their buckets, as a block."""
    ids, versions, bucket, place = unpack_home(blocks, "bucket", "place")
    order = np.lexsort([place, versions, ids])
    ids, versions, bucket, place = (x[order] for x in (ids, versions, bucket, place))
    first = first_of_document(ids, versions)
    new = np.concatenate([[True], np.diff(place) != 0])  # repeated rows name the same places again
    new[first] = True
    found = [packed(bucket=bucket[a:b][new[a:b]], place=place[a:b][new[a:b]]) for a, b in zip(first.tolist(), [*first[1:].tolist(), len(ids)])]
    return pd.DataFrame({"id": ids[first], "version": versions[first], "found": found})


def pack_surroundings(ids: np.ndarray, versions: np.ndarray, texts: list[bytes], found: list[bytes], width: int) -> Iterator[tuple[int, bytes]]:
    """The bytes that the windows of the given anchors cover, a block for each bucket."""
    data = np.frombuffer(b"".join(texts), "uint8")
    sizes = np.fromiter(map(len, texts), "int64", len(texts))
    parts = [unpacked(f) for f in found]
    doc = np.repeat(np.arange(len(parts)), [len(p["place"]) for p in parts])
    place = np.concatenate([p["place"] for p in parts])
    base = (np.cumsum(sizes) - sizes)[doc]
    for bucket, at in by_bucket(np.concatenate([p["bucket"] for p in parts])):
        start, size = place[at] >> 16, (place[at] & 0xFFFF) + width - 1
        inside = np.arange(size.sum()) + np.repeat(base[at] + start - np.cumsum(size) + size, size)
        yield bucket, packed(doc_id=ids[doc[at]], version=versions[doc[at]], start=start, size=size.astype("int32"), text=data[inside])


def maximal_repeats(texts: list[bytes], ids: np.ndarray, width: int) -> Iterator[tuple[int, int, int]]:
    """(text number, start, end) of repeats of ``width`` bytes or more that a text with a smaller id holds."""
    data = np.frombuffer(b"".join(texts) + bytes(max(map(len, texts)) + 8), "uint8")
    sizes = np.fromiter(map(len, texts), "int64", len(texts))
    counts = sizes - width + 1
    text = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    place, left = (np.cumsum(sizes) - sizes)[text] + start, sizes[text] - start

    # A repeat shares its first ``width`` bytes, so only suffixes whose beginning several owners hold are sorted.
    beginning = window_hashes(data, width)[place]
    order = np.argsort(beginning)
    runs = np.flatnonzero(np.concatenate([[True], np.diff(beginning[order]) != 0]))
    owner = ids[text[order]]
    held = np.minimum.reduceat(owner, runs) != np.maximum.reduceat(owner, runs)
    some = np.sort(order[np.repeat(held, np.diff(np.append(runs, len(order))))])
    if not len(some):
        return
    text, start, place, left = (x[some] for x in (text, start, place, left))

    # The suffix array: suffixes in the order of their bytes, eight at a time; a shorter one first.
    eight = np.zeros(len(data) - 7, "uint64")
    for i in range(8):
        eight = (eight << np.uint64(8)) | data[i : len(data) - 7 + i]
    keys = []
    for i in range(0, int(sizes.max()), 8):
        cut = np.clip(left - i, 0, 8).astype("uint64") * np.uint64(8)
        word = eight[np.minimum(place + i, len(eight) - 1)]
        keys.append(np.where(cut > 0, word >> (np.uint64(64) - np.maximum(cut, np.uint64(8))) << (np.uint64(64) - np.maximum(cut, np.uint64(8))), np.uint64(0)))
    order = np.lexsort([left, *keys[::-1]])
    text, start, place, left = (x[order] for x in (text, start, place, left))

    # Length of the common prefix of each suffix and the next one.
    common = np.zeros(len(order), "int64")
    reach = np.minimum(left[:-1], left[1:])
    going = np.flatnonzero(reach > 0)
    for i in range(int(sizes.max())):
        going = going[(reach[going] > i)]
        going = going[data[place[going] + i] == data[place[going + 1] + i]]
        if not len(going):
            break
        common[going] = i + 1

    before = np.where(start > 0, data[np.maximum(place - 1, 0)].astype("int64"), -1 - np.arange(len(place)))
    owner = ids[text]
    deep = common >= width
    heads = np.flatnonzero(deep & ~np.concatenate([[False], deep[:-1]]))
    tails = np.flatnonzero(~deep & np.concatenate([[False], deep[:-1]])) + 1
    if not len(heads):
        return
    bounds = np.column_stack([heads, tails]).ravel()
    padded = [np.append(x, x[-1]) for x in (before, owner)]
    spread = [np.maximum.reduceat(x, bounds)[::2] != np.minimum.reduceat(x, bounds)[::2] for x in padded]
    for head, tail in zip(heads[spread[0] & spread[1]].tolist(), tails[spread[0] & spread[1]].tolist()):
        # Stack scan: an interval is complete when the common prefix becomes shorter than its own.
        stack: list[tuple[int, int]] = []
        for i, length in enumerate([*common[head : tail - 1].tolist(), 0], head):
            low = i
            while stack and stack[-1][0] > length:
                depth, low = stack.pop()
                inside = slice(low, i + 1)
                if (before[inside] == before[low]).all():
                    continue  # every occurrence goes on to the left, in a longer repeat
                late = low + np.flatnonzero(owner[inside] > owner[inside].min())
                yield from zip(text[late].tolist(), start[late].tolist(), (start[late] + depth).tolist())
            if length and (not stack or stack[-1][0] < length):
                stack.append((length, low))


def late_repeats(blocks: list[bytes], width: int) -> tuple[np.ndarray, ...]:
    """Ids, versions, starts and ends of the spans to remove around the anchors of one bucket."""
    numbers: dict[bytes, int] = {}
    parts = []
    for block in blocks:  # one block's texts at a time; equal ones are kept once
        part = unpacked(block)
        ends, whole = np.cumsum(part["size"]).tolist(), part.pop("text").tobytes()
        part["same"] = np.fromiter((numbers.setdefault(whole[a:b], len(numbers)) for a, b in zip([0, *ends], ends)), "int64", len(ends))
        parts.append(part)
    ids, versions, places, sizes, same = (np.concatenate([p[k] for p in parts]) for k in ("doc_id", "version", "start", "size", "same"))
    distinct = list(numbers)
    first = np.full(len(distinct), np.iinfo("int64").max)
    np.minimum.at(first, same, ids)
    copied = np.flatnonzero(ids > first[same])
    spans = [(ids[copied], versions[copied], places[copied], places[copied] + sizes[copied])]
    found = pd.DataFrame(maximal_repeats(distinct, first, width), columns=["same", "from", "to"])
    if len(found):
        own = np.flatnonzero(ids == first[same])
        own = pd.DataFrame({"same": same[own], "id": ids[own], "version": versions[own], "place": places[own]}).merge(found, on="same")
        spans.append((own["id"].to_numpy(), own["version"].to_numpy(), (own["place"] + own["from"]).to_numpy(), (own["place"] + own["to"]).to_numpy()))
    return merged_spans(*map(np.concatenate, zip(*spans)))


def merged_spans(ids: np.ndarray, versions: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """The maximal runs that the spans of each document cover; spans may overlap or touch."""
    order = np.lexsort([starts, versions, ids])
    ids, versions, starts, ends = (x[order] for x in (ids, versions, starts, ends))
    if not len(ids):
        return ids, versions, starts, ends
    # Documents lie one after another on a common line, further apart than any text is long.
    document = np.zeros(len(ids), "int64")
    document[first_of_document(ids, versions)[1:]] = 1 << 32
    document = np.cumsum(document)
    reach = np.maximum.accumulate(document + ends)
    new = np.flatnonzero(np.concatenate([[True], document[1:] + starts[1:] > reach[:-1]]))
    last = np.append(new[1:], len(ids)) - 1
    return ids[new], versions[new], starts[new], reach[last] - document[last]


def spans_by_document(blocks: list[bytes]) -> pd.DataFrame:
    """One row for each document of a home, with all runs to remove from it."""
    ids, versions, starts, ends = merged_spans(*unpack_home(blocks, "start", "end"))
    first = first_of_document(ids, versions)
    return pd.DataFrame({"id": ids[first], "version": versions[first], "starts": np.split(starts, first[1:]), "ends": np.split(ends, first[1:])})


def remove_repeats(docs: DataFrame, width: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte covered by a ``width``-byte string that starts in an earlier document too.

    Columns: ``id``, ``n_bytes``, ``starts`` and ``ends`` (the removed runs, in bytes) and ``kept``
    (the remaining bytes). ``width`` must exceed ``GRAM``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("version"), text.cast("binary").alias("data"))
    total = docs.select(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = max(1, math.ceil(total / BUCKET_BYTES))

    def deal_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, versions, texts in _chunks(batch["id"].tolist(), batch["version"].tolist(), batch["data"].tolist()):
                found = anchors(texts, width)
                bucket = (found["hash"] % np.uint64(buckets)).astype("int64")
                rest = (found["hash"] // np.uint64(buckets)).astype("uint32")
                out = [(b, pack_anchors(ids, versions, found, rest, at)) for b, at in by_bucket(bucket)]
                yield pd.DataFrame(out, columns=["bucket", "block"])

    def meet(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        ids, versions, places = common_anchors(group["block"].tolist())
        return pack_by_home(buckets, ids, versions, bucket=np.full(len(ids), key[0], "int32"), place=places)

    def deal_surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["found"].notna()]
            if len(batch):
                out = pack_surroundings(batch["id"].to_numpy("int64"), batch["version"].to_numpy("int64"), batch["data"].tolist(), batch["found"].tolist(), width)
                yield pd.DataFrame(out, columns=["bucket", "block"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, versions, starts, ends = late_repeats(group["block"].tolist(), width)
        return pack_by_home(buckets, ids, versions, start=starts, end=ends)

    @F.pandas_udf("binary")
    def cut(data: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([b"".join(text[a:b] for a, b in zip([0, *out], [*into, len(text)])) for text, into, out in zip(data, starts, ends)], dtype=object)

    whole = rows.where("id is not null")
    shared = whole.mapInPandas(deal_anchors, BLOCKS).groupBy("bucket").applyInPandas(meet, HOMES)
    by_doc = shared.groupBy("home").applyInPandas(lambda group: anchors_by_document(group["block"].tolist()), "id long, version long, found binary")
    # Both joins keep every row, so that they read one and the same shuffle of the documents.
    near = rows.join(by_doc.hint("shuffle_hash"), ["id", "version"], "left")
    spans = near.mapInPandas(deal_surroundings, BLOCKS).groupBy("bucket").applyInPandas(compare, HOMES)
    by_doc = spans.groupBy("home").applyInPandas(lambda group: spans_by_document(group["block"].tolist()), "id long, version long, starts array<int>, ends array<int>")
    joined = rows.join(by_doc.hint("shuffle_hash"), ["id", "version"], "left")
    none = F.array().cast("array<int>")
    found = joined.select("id", "data", F.coalesce("starts", none).alias("starts"), F.coalesce("ends", none).alias("ends"))
    return found.select("id", F.octet_length("data").alias("n_bytes"), "starts", "ends", cut("data", "starts", "ends").alias("kept"))
