"""Packing documents into fixed windows by lexical retrieval.

Documents are filed under their telling words and the files are dealt to partitions. These are cut, in
order, into shards of bounded size, each with a BM25 inverted index. Two texts are filed together about as
often as their telling words agree, however many shards there are. A window starts with a seed document;
the index returns its most similar unused neighbours, and these fill the window in turn. The one that
reaches the end is cut there, and what is left of it seeds the next window. So windows hold related texts
and only a shard's last one is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.bpe import default_tokenizer, piece_table, share_tokenizer
from apportion.llm.tables import blocks, read, small_batches
from apportion.llm.words import Words, mix, row_slices, word_chunks

WINDOW = 1024
END_ID = 0
SHARD_BYTES = 2 << 20
"""Text that one inverted index covers; at most twice as much, and one text."""
PARTITION_SHARDS = 8
"""Shards that one task packs, one after another, on average."""
WORD_BITS = 43
"""Leading bits of a word's hash that tell words apart; the other 21 number the texts of a chunk."""
COUNTED_WORDS = 4 << 20
"""Words of different texts that a task holds before it adds them up."""
RANGE_SHARDS = 16
"""Shards for each range of words whose counts one task adds up."""
SHARD_FILL = 0.25
"""Part of a shard that the texts with a telling word fill at least."""
PLACES = 3
"""Telling words a text is filed under, one below the other."""
K1, B = 1.2, 0.75
QUERY_TERMS = 24
"""A document's most telling terms, which find its neighbours."""
RANKED = 8
"""Neighbours that are put in order by all terms they share with the document."""

PIECES = "row long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each begin on, `size` of them, one range after another."""
    upto = np.cumsum(size)
    return np.repeat(begin - upto + size, size) + np.arange(size.sum())


class Bm25:
    """Inverted index over the documents of a shard."""

    def __init__(self, texts: pa.Array):
        n = len(texts)
        hashes, docs, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for part in word_chunks(texts, lower=True):
            hashes.append(part.hashes)
            docs.append(np.repeat(np.arange(len(part.counts)) + part.first_row, part.counts))
            counts.append(part.counts)
        terms, docs, lengths = map(np.concatenate, (hashes, docs, counts))
        low = np.uint64((1 << n.bit_length()) - 1)
        order = np.argsort((terms & ~low) | docs.view(np.uint64))  # by term, then by document
        terms, docs = terms[order], docs[order]
        new_term = np.append(True, terms[1:] != terms[:-1])[: len(terms)]
        first = np.flatnonzero(new_term | np.append(True, docs[1:] != docs[:-1])[: len(terms)])
        count = np.diff(np.append(first, len(terms)))
        self.docs, term = docs[first], np.cumsum(new_term)[first] - 1
        self.begin = np.flatnonzero(np.append(True, term[1:] != term[:-1])[: len(term)])
        self.end = np.append(self.begin[1:], len(term))
        spread = self.end - self.begin
        idf = np.log1p((n - spread + 0.5) / (spread + 0.5))
        norm = K1 * (1 - B + B * lengths / max(lengths.mean(), 1)) if n else lengths
        self.weights = idf[term] * count * (K1 + 1) / (count + norm[self.docs])
        # A document's own terms that others have too, the most telling first.
        useful = np.flatnonzero(spread[term] > 1)
        useful = useful[np.lexsort((-self.weights[useful], self.docs[useful]))]
        self.own_terms, self.own = term[useful], np.searchsorted(self.docs[useful], np.arange(n + 1))
        self.n = n
        by_doc = np.argsort(self.docs.astype(np.min_scalar_type(n)), kind="stable")  # faster on short integers
        self.all_terms, self.all_weights = term[by_doc], self.weights[by_doc]
        self.of = np.searchsorted(self.docs[by_doc], np.arange(n + 1))
        self.wanted = np.zeros(len(self.begin), bool)

    def neighbours(self, doc: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share telling terms with one, the most similar first.

        The most telling terms find them; the best of these are ordered by their full BM25 score.
        """
        terms = self.own_terms[self.own[doc] : self.own[doc + 1]][:QUERY_TERMS]
        if not len(terms):
            return terms
        at = _ranges(self.begin[terms], self.end[terms] - self.begin[terms])
        scores = np.bincount(self.docs[at], self.weights[at], self.n) * unused
        found = np.flatnonzero(scores)
        found = found[np.argsort(-scores[found], kind="stable")]
        head = found[:RANKED]
        if len(head) > 1:
            own = self.all_terms[self.of[doc] : self.of[doc + 1]]
            self.wanted[own] = True
            size = self.of[head + 1] - self.of[head]
            first, at = np.cumsum(size) - size, _ranges(self.of[head], size)
            full = np.add.reduceat(self.all_weights[at] * self.wanted[self.all_terms[at]], first)
            self.wanted[own] = False
            found[: len(head)] = head[np.argsort(-full, kind="stable")]
        return found


def fill_windows(sizes: np.ndarray, index: Bm25, window: int) -> list[tuple[int, int, int, int, int]]:
    """Place all documents: (document, start in it, length, sequence, offset there) of each piece."""
    unused = np.ones(len(sizes), bool)
    pieces: list[tuple[int, int, int, int, int]] = []
    sequence, room, following = 0, window, 0
    queue: list[int] = []  # the seed's neighbours, the next one last
    while True:
        while queue and not unused[queue[-1]]:
            queue.pop()
        new_seed = not queue
        if new_seed:
            following += int(np.argmax(unused[following:])) if following < len(sizes) else 0
            if following == len(sizes) or not unused[following]:
                return pieces
            queue = [following]
        doc = queue.pop()
        unused[doc] = False
        start, left = 0, int(sizes[doc])
        while left:
            take = min(left, room)
            pieces.append((doc, start, take, sequence, window - room))
            start, left, room = start + take, left - take, room - take
            if not room:
                sequence, room, new_seed = sequence + 1, window, True
        if new_seed:
            queue = index.neighbours(doc, unused)[::-1].tolist()


def _starts_of_runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def _words_of_texts(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each word's key and the text it stands in, once for each such text, by key."""
    shift = np.uint64(64 - WORD_BITS)
    filled = np.flatnonzero(part.counts)
    row = np.repeat(np.arange(len(filled), dtype=np.uint64), part.counts[filled])
    pairs = np.sort((part.hashes >> shift << shift) | row)
    pairs = pairs[_starts_of_runs(pairs)]
    return pairs >> shift, filled[pairs & ((np.uint64(1) << shift) - np.uint64(1))]


def _spread_of_words(batches: Iterator[pa.RecordBatch], n_ranges: int) -> Iterator[pa.RecordBatch]:
    """In how many of the texts each word stands; a row holds the words of one range of keys."""
    edges = [(i << WORD_BITS) // n_ranges for i in range(n_ranges + 1)]
    held: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        words = np.sort(np.concatenate(held))
        first = _starts_of_runs(words)
        words, spread = words[first], np.diff(np.append(first, len(words)))
        at = np.searchsorted(words, np.array(edges, np.uint64))
        cut = [slice(i, j) for i, j in zip(at[:-1], at[1:])]
        return pa.record_batch({"range": np.arange(n_ranges), "words": pa.array([words[c].tobytes() for c in cut], pa.binary()),
                                "spread": pa.array([spread[c].astype("u4").tobytes() for c in cut], pa.binary())})

    for batch in batches:
        held += [_words_of_texts(part)[0] for part in word_chunks(batch["text"], lower=True)]
        if sum(map(len, held)) >= COUNTED_WORDS:
            yield counted()
            held.clear()
    if held:
        yield counted()


def telling_words(docs: DataFrame, n: int, n_shards: int, text: str = "text") -> tuple[pd.Series, np.ndarray]:
    """How many partitions the texts with a word can fill, by the word's key, and each word's rank.

    The words are those to file `n` texts under, by ascending key. They stand in enough of all texts to fill a good part of a shard; rarer ones would
    bring too few texts together. Ranks are drawn at random with rare words ahead, so the first word of
    two texts is the same with a chance of their weighted overlap. Words that can fill more than one partition
    come last.
    """
    n_ranges, least = blocks(n_shards, RANGE_SHARDS), max(2.0, n / n_shards * SHARD_FILL)

    def telling(parts: pa.Table) -> pa.Table:
        words = np.frombuffer(b"".join(parts["words"].to_pylist()), np.uint64)
        spread = np.frombuffer(b"".join(parts["spread"].to_pylist()), "u4").astype(np.int64)
        order = np.argsort(words)
        words, spread = words[order], spread[order]
        first = _starts_of_runs(words)
        words, spread = words[first], np.add.reduceat(spread, first) if len(first) else spread
        enough = spread >= least
        return pa.table({"word": words[enough].view(np.int64), "spread": spread[enough]})

    found = (docs.select(F.col(text).alias("text"))
             .mapInArrow(lambda batches: _spread_of_words(batches, n_ranges), "range long, words binary, spread binary")
             .groupBy("range").applyInArrow(telling, "word long, spread long").toPandas())
    words, spread = found["word"].to_numpy(np.int64).view(np.uint64), found["spread"].to_numpy(np.float64)
    order = np.argsort(words)
    words, spread = words[order], spread[order]
    drawn = (mix(words) >> np.uint64(11)).astype(np.float64) + 0.5
    waits = -np.log(drawn / (1 << 53)) / (np.log(n / spread) ** 2 + 1e-9)
    fills = np.ceil(spread * n_shards / (max(n, 1) * PARTITION_SHARDS)).astype(np.uint64)
    rank = np.empty(len(words), np.int64)
    rank[np.lexsort((waits, fills > 1))] = np.arange(len(words))
    return pd.Series(fills, words), rank


def file_texts(texts: pa.Array, copy: np.ndarray, salt: np.ndarray, words: np.ndarray, rank: np.ndarray,
               fills: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each text is filed: PLACES numbers that are compared one after another, and its part of the first file.

    Copy 0 of a text goes under its telling words of lowest rank, copy 1 starts at the next one, and so on.
    A text without telling words, or with more copies than those, goes to a random place. The file of a word
    that can fill several partitions has as many parts, which `fills` gives by the word's rank; a text's part
    is drawn at random.
    """
    places = np.stack([mix(salt.view(np.uint64) + np.uint64(i)) for i in range(PLACES)], 1).view(np.int64)
    drawn, part_of_file = places[:, 0].view(np.uint64).copy(), np.zeros(len(texts), np.uint64)
    for part in word_chunks(texts, lower=True):
        if not len(words) or not len(part.hashes):
            continue
        keys, row = _words_of_texts(part)
        first = _starts_of_runs(keys)
        at = np.minimum(np.searchsorted(words, keys[first]), len(words) - 1)
        told = np.flatnonzero(words[at] == keys[first])
        size = np.diff(np.append(first, len(keys)))[told]
        own = np.sort((row[_ranges(first[told], size)] << 32) + np.repeat(rank[at[told]], size))
        begin = np.searchsorted(own, np.arange(len(part.counts) + 1) << 32)
        n, rows = np.diff(begin), np.arange(len(part.counts)) + part.first_row
        filed = np.flatnonzero(copy[rows] < n)
        for i in range(PLACES):
            nth = begin[filed] + (copy[rows[filed]] + i) % n[filed]
            word = own[nth] & 0xFFFFFFFF
            places[rows[filed], i] = mix(word.astype(np.uint64) + np.uint64(1)).view(np.int64)
            if i == 0:
                part_of_file[rows[filed]] = drawn[rows[filed]] % fills[word]
    return places, part_of_file


def _shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Cut a partition's rows, in order, into shards of `size` to twice as many bytes of text."""
    held: list[tuple[int, pa.RecordBatch]] = []
    for batch in batches:
        for rows in row_slices(batch["text"], max(size // 16, 1)):
            part = batch.slice(rows.start, rows.stop - rows.start)
            held.append((pc.sum(pc.binary_length(part["text"])).as_py() or 0, part))
            if sum(n for n, _ in held) >= 2 * size:
                upto = int(np.searchsorted(np.cumsum([n for n, _ in held]), size)) + 1
                yield pa.Table.from_batches([p for _, p in held[:upto]])
                held = held[upto:]
    if held:
        yield pa.Table.from_batches([p for _, p in held])


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents' ids into sequences of at most `window` ids.

    A document is its text's ids, without added special tokens, and a closing id 0. Returns a row for each
    piece: the key, `start` and `length` in the document, the piece's `ids` as little-endian unsigned
    32-bit integers, `doc_tokens` of the whole document, `sequence_id` and `offset` there. Every id is in
    exactly one piece. A null text counts as empty and is a document of one id. Repeated texts are packed
    one by one and filed under different words as far as there are any, the rest at random. An empty table
    gives no pieces.
    """
    small_batches(docs.sparkSession)
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    length, size = F.octet_length(F.col(text)), SHARD_BYTES
    total, n_filled = docs.agg(F.sum(length), F.count_if(length > 0)).first()
    n_shards = blocks(total, size)
    n_parts = blocks(n_shards, PARTITION_SHARDS)
    telling, rank = telling_words(docs, n_filled, n_shards, text) if n_shards > 1 else (pd.Series(dtype=np.uint64), np.zeros(0, np.int64))
    words, fills = telling.index.to_numpy(np.uint64), telling.to_numpy()[np.argsort(rank)]

    places = [f"place{i}" for i in range(PLACES)]

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, part_of_file = file_texts(batch["text"], batch["copy"].to_numpy(), batch["salt"].to_numpy(), words, rank, fills)
            part = ((found[:, 0].view(np.uint64) + part_of_file) % np.uint64(n_parts)).astype(np.int32)  # side by side
            yield pa.record_batch({"row": batch["row"], "text": batch["text"], "part": part}
                                  | {p: found[:, i] for i, p in enumerate(places)} | {"salt": batch["salt"]})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = None
        for shard in _shards(batches, size):
            texts = shard["text"].cast(pa.large_string()).combine_chunks()
            texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
            ids = [np.append(i, np.uint32(END_ID)) for run in piece_table(shared).encode(texts) for i in run.ids()]
            sizes = np.array([len(i) for i in ids])
            placed = fill_windows(sizes, Bm25(texts), window)
            doc, start, length, sequence, offset = np.array(placed, np.int64).reshape(-1, 5).T
            first = shard["partition"][0].as_py() << 32 if first is None else first
            yield pa.record_batch({
                "row": shard["row"].combine_chunks().take(pa.array(doc)), "start": start, "length": length,
                "ids": pa.array([ids[d][a : a + n].astype("<u4").tobytes() for d, a, n in zip(doc, start, length)], pa.binary()),
                "doc_tokens": sizes[doc], "sequence_id": first + sequence, "offset": offset})
            first += int(sequence[-1]) + 1

    rows = docs.select(F.col(key).cast("long").alias("row"), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("same"),
                       F.xxhash64(F.col(key), F.monotonically_increasing_id()).alias("salt"))
    repeated = docs.groupBy(F.xxhash64(F.col(text)).alias("same")).agg(F.count("*").alias("n")).where("n > 1")
    copy = F.coalesce(F.pmod("salt", "n"), F.lit(0)).alias("copy")
    texts = rows.join(repeated, "same", "left").select("row", "text", "salt", copy)
    order = ["part", *places, "salt"]
    filed = texts.mapInArrow(file, "row long, text string, part int, " + ", ".join(f"{p} long" for p in order[1:]))
    dealt = filed.repartitionById(n_parts, F.col("part")).sortWithinPartitions(*order)
    return dealt.select("row", "text", F.spark_partition_id().alias("partition")).mapInArrow(pack, PIECES).withColumnRenamed("row", key)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's ids in sequences of 1024, with a checksum of each piece."""
    pieces = pack_documents(read(spark, data_dir, "documents", "doc_id", "text"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
