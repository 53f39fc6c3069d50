"""Substring dedup by relative Lempel-Ziv parsing against indexed reference blocks.

The corpus is its own reference. It is cut into passages, and every passage is indexed in the reference
block that its anchor belongs to. The anchor is the smallest hash among the short word runs inside a
window, so equal windows have equal anchors and meet in the same block, wherever they come from. There a
text's passages are parsed into factors: runs of words, of a window's length or more, that are copied from
one other place of the block. They are the duplicate spans. Where a factor ends, the windows across its
boundary are looked up too, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.tables import GAP, blocks, read, small_batches, text_bytes
from apportion.llm.words import mix, row_slices, span_hash, word_chunks

WINDOW = 35
ANCHOR_WORDS = 6
BLOCK_BYTES = 8 << 20
"""Text whose passages one reference block indexes, on average."""
BLOCK_WINDOWS = 2 << 20
"""Windows that one task indexes; a block with more of them is divided by window."""

SLICE_BYTES = 16 << 20
"""Text that a task parses at once; bounds its memory when texts are long."""

PASSAGES = "block int, id binary, start binary, size binary, windows binary, spans binary"


def _anchors(hashes: np.ndarray, n_windows: int, window: int) -> np.ndarray:
    """For each window, the hash of its smallest run of ANCHOR_WORDS words."""
    k = min(ANCHOR_WORDS, window)
    at = np.arange(len(hashes) - k + 1)
    low = span_hash(hashes, at, at + k)
    # Minimum over every `width` runs, by doubling.
    width, reach = window - k + 1, 1
    while reach * 2 <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < width:
        low = np.minimum(low[: len(low) - (width - reach)], low[width - reach :])
    return low[:n_windows]


def _merge(starts: np.ndarray, ends: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join overlapping or adjoining spans of each owner."""
    order = np.lexsort((starts, owners))
    starts, ends, owners = starts[order], ends[order], owners[order]
    far = ends.copy()
    new = np.ones(len(starts), bool)
    if len(starts) > 1:
        # Ends grow with starts because all spans of one owner come from windows of one length.
        new[1:] = (owners[1:] != owners[:-1]) | (starts[1:] > far[:-1])
    first = np.flatnonzero(new)
    return starts[first], np.append(ends[first[1:] - 1], ends[-1:]), owners[first]


def _windows(texts: pa.Array, window: int) -> tuple[np.ndarray, ...] | None:
    """All windows of some texts: hash, anchor, text and place of each, whether it repeats, whether it goes on.

    Of a window that occurs several times among the texts, one occurrence goes on, to let the rest of
    the corpus know.
    """
    hashes, anchors, owner, start = [], [], [], []
    for part in word_chunks(texts):
        counts = part.counts
        if len(part.hashes) < window:
            continue
        at = np.arange(len(part.hashes) - window + 1)
        row = np.repeat(np.arange(len(counts)), counts)
        inside = row[at] == row[at + window - 1]
        at = at[inside]
        hashes.append(span_hash(part.hashes, at, at + window))
        anchors.append(_anchors(part.hashes, len(part.hashes) - window + 1, window)[inside])
        owner.append((row[at] + part.first_row).astype(np.int32))
        start.append((at - part.bounds[row[at]]).astype(np.int32))
    if not hashes:
        return None
    hashes, anchors, owner, start = map(np.concatenate, (hashes, anchors, owner, start))
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    repeated = np.zeros(len(hashes), bool)
    repeated[order[1:]] |= same
    repeated[order[:-1]] |= same
    go_on = np.ones(len(hashes), bool)
    go_on[order[1:][same]] = False
    return hashes, anchors, owner, start, repeated, go_on


def _block_sizes(texts: pa.Array, n_blocks: int, window: int) -> pa.RecordBatch:
    """How many windows of some texts go to each reference block."""
    found = _windows(texts, window)
    anchors = found[1][found[5]] if found else np.zeros(0, np.uint64)
    block, n = np.unique((mix(anchors) % np.uint64(n_blocks)).astype(np.int32), return_counts=True)
    return pa.record_batch({"block": block, "n": n})


def _passages(ids: np.ndarray, texts: pa.Array, parts: np.ndarray, window: int) -> Iterator[pa.RecordBatch]:
    """Passages of some texts by reference block. What repeats among these texts is settled here.

    `parts` tells into how many parts each block is divided. Equal windows are always in the same part.
    However many copies a passage has, a block gets one for each call at most.
    """
    found = _windows(texts, window)
    if found is None:
        return
    hashes, anchors, owner, start, repeated, go_on = found
    spans = _merge(start[repeated], start[repeated] + window, owner[repeated]) if repeated.any() else None

    # A run of windows with one anchor in one text is a passage; a divided block gets it in pieces.
    at = np.flatnonzero(go_on)
    block = (mix(anchors[at]) % np.uint64(len(parts))).astype(np.int64)
    block = ((np.cumsum(parts) - parts)[block] + (hashes[at] % parts[block].astype(np.uint64)).astype(np.int64)).astype(np.int32)
    begins = np.ones(len(at), bool)
    begins[1:] = ((np.diff(at) != 1) | (anchors[at[1:]] != anchors[at[:-1]]) | (owner[at[1:]] != owner[at[:-1]])
                  | (block[1:] != block[:-1]))
    first = np.flatnonzero(begins)
    size = np.diff(np.append(first, len(at)))
    block = block[first]
    by_block = np.argsort(block, kind="stable")
    first, size, block = first[by_block], size[by_block], block[by_block]
    gather = np.repeat(first - np.append(0, np.cumsum(size)[:-1]), size) + np.arange(len(at))
    windows, heads = hashes[at[gather]], at[first]
    cuts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
    upto = np.append(0, np.cumsum(size))
    rows = {"block": [], "id": [], "start": [], "size": [], "windows": [], "spans": []}
    for a, b in zip(cuts, np.append(cuts[1:], len(block))):
        values = (int(block[a]), ids[owner[heads[a:b]]].tobytes(), start[heads[a:b]].tobytes(),
                  size[a:b].astype(np.uint32).tobytes(),
                  windows[upto[a] : upto[b]].tobytes(), None)
        for name, value in zip(rows, values):
            rows[name].append(value)
    if spans is not None:
        found = np.rec.fromarrays([ids[spans[2]], spans[0].astype(np.int32), spans[1].astype(np.int32)], names="id,start,end")
        for name, value in zip(rows, (int(ids[0] % parts.sum()), None, None, None, None, found.tobytes())):
            rows[name].append(value)
    schema = pa.schema([("block", pa.int32()), *[(n, pa.binary()) for n in list(rows)[1:]]])
    yield pa.record_batch([pa.array(rows[f.name], f.type) for f in schema], schema=schema)


SPAN = np.dtype([("id", np.int64), ("start", np.int32), ("end", np.int32)])


def _factors(windows: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of every factor of a block's passages. `passage` numbers the passage of each window.

    A window is copied from its last occurrence before it in the block, or from the next one if it is the
    first. A factor goes on as long as the place it is copied from does. The next factor is looked for from
    the very next window, so windows across the boundary between two factors are checked like any other.
    """
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    source = np.full(len(windows), -1)
    source[order[:-1][same]] = order[1:][same]
    source[order[1:][same]] = order[:-1][same]
    at = np.flatnonzero(source >= 0)
    source = source[at]
    goes_on = ((np.diff(at) == 1) & (np.diff(source) == 1)
               & (passage[at[1:]] == passage[at[:-1]]) & (passage[source[1:]] == passage[source[:-1]]))
    edges = np.flatnonzero(~goes_on)
    return at[np.append(0, edges + 1)[: len(at)]], at[np.append(edges, len(at) - 1)[: len(at)]]


def _parse_block(rows: pd.DataFrame, window: int) -> pd.DataFrame:
    """Factor every passage of a reference block against the block; return the duplicate spans by text."""
    known = [np.frombuffer(x, SPAN) for x in rows["spans"] if x is not None]
    indexed = rows[rows["windows"].notna()]
    spans = np.concatenate([*known, np.zeros(0, SPAN)])
    if len(indexed):
        ids, start, size, windows = (np.frombuffer(b"".join(indexed[c]), t) for c, t in (
            ("id", np.int64), ("start", np.int32), ("size", np.uint32), ("windows", np.uint64)))
        passage = np.repeat(np.arange(len(size)), size)
        first, last = _factors(windows, passage)
        of = passage[first]
        shift = start[of] - (np.cumsum(size.astype(np.int64)) - size)[of]
        more = np.zeros(len(first), SPAN)
        more["id"], more["start"], more["end"] = ids[of], first + shift, last + shift + window
        spans = np.concatenate([spans, more])
    if not len(spans):
        return pd.DataFrame({"__text": pd.Series(dtype="int64"), "__spans": pd.Series(dtype=object)})
    spans = np.unique(spans)
    new = np.ones(len(spans), bool)
    new[1:] = (spans["id"][1:] != spans["id"][:-1]) | (spans["start"][1:] > spans["end"][:-1])
    first = np.flatnonzero(new)
    merged = spans[first]
    merged["end"] = np.maximum.reduceat(spans["end"], first)
    cuts = np.flatnonzero(np.append(True, merged["id"][1:] != merged["id"][:-1]))
    pairs = np.stack([merged["start"], merged["end"]], 1)
    return pd.DataFrame({"__text": merged["id"][cuts], "__spans": [
        pairs[a:b].tobytes() for a, b in zip(cuts, np.append(cuts[1:], len(merged)))]})


def _cut(texts: pa.Array, spans: list[list[bytes] | None]) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Take the spans' words out of each text, with the white space that follows them.

    Returns the shortened texts, null where nothing goes, and the numbers of words before and taken out.
    """
    kept, n_words, n_removed = [], [], []
    for part in word_chunks(texts):
        for i, (a, b) in enumerate(zip(part.bounds[:-1], part.bounds[1:])):
            n, found = int(b - a), spans[part.first_row + i]
            n_words.append(n)
            if not found:
                kept.append(None)  # the text as it is
                n_removed.append(0)
                continue
            edge = np.zeros(n + 1, np.int32)
            pairs = np.frombuffer(b"".join(found), np.int32).reshape(-1, 2)
            np.add.at(edge, pairs[:, 0], 1)
            np.add.at(edge, pairs[:, 1], -1)
            out = np.cumsum(edge[:-1]) > 0
            turns = np.flatnonzero(np.diff(np.concatenate(([True], out, [True])).astype(np.int8)))
            starts = part.starts[a:b]
            pieces = [part.data[starts[s] : part.ends[a:b][e - 1] if e == n else starts[e]].tobytes()
                      for s, e in zip(turns[::2], turns[1::2])]
            kept.append(b"".join(pieces).decode("utf-8"))
            n_removed.append(int(out.sum()))
    return pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())


def index_passages(texts: DataFrame, n_blocks: int, window: int = WINDOW) -> DataFrame:
    """Passages of all texts (_id, _text) by reference block.

    A short notice that stands in many texts gives their windows one anchor, however different they are.
    So windows are counted first, and a block with too many is divided.
    """
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch["_text"], SLICE_BYTES):
                yield _block_sizes(batch["_text"][rows], n_blocks, window)

    parts = np.ones(n_blocks, np.int64)
    for block, n in texts.select("_text").mapInArrow(sizes, "block int, n long").groupBy("block").agg(F.sum("n")).collect():
        parts[block] = blocks(n, BLOCK_WINDOWS)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch["_text"], SLICE_BYTES):
                yield from _passages(batch["_id"].to_numpy()[rows], batch["_text"][rows], parts, window)

    return texts.mapInArrow(passages, PASSAGES)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Take every passage out of the texts that also stands anywhere else in the corpus.

    A word goes if it lies in a run of `window` words that also starts at another place, in the same text
    or another; so all copies go. Returns the input's columns with the shortened text, and `n_words` and
    `n_removed`, the words before and the words taken out. Other words and the white space between them
    stay as they are. A null or empty text has no words and stays; an empty table gives an empty one.
    Rows that are equal in key and text get equal results.
    """
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    small_batches(docs.sparkSession)
    ident = F.xxhash64(F.col(key), F.col(text))
    n_blocks = blocks(text_bytes(docs, text), BLOCK_BYTES)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shorter, n_words, n_removed = _cut(batch[text], batch["__spans"].to_pylist())
            texts = pc.coalesce(shorter.cast(batch[text].type), batch[text])
            columns = [texts if n == text else batch[n] for n in names]
            yield pa.record_batch([*columns, n_words, n_removed], names=[*names, "n_words", "n_removed"])

    indexed = index_passages(docs.select(ident.alias("_id"), F.col(text).alias("_text")), n_blocks, window)
    spans = (indexed.groupBy("block").applyInPandas(lambda rows: _parse_block(rows, window), "__text long, __spans binary")
             .groupBy("__text").agg(F.collect_list("__spans").alias("__spans")))  # at most a text's own spans
    marked = docs.select(*[F.col(f"`{c}`") for c in names], ident.alias("__row")).join(
        spans, F.col("__row") == F.col("__text"), "left").drop("__row", "__text")
    schema = docs.select(*[F.col(f"`{c}`") for c in names]).schema.add("n_words", "long").add("n_removed", "long")
    return marked.mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many stand in passages that repeat, and a digest of the rest."""
    cut = remove_repeated_passages(read(spark, data_dir, "documents", "doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), GAP, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
