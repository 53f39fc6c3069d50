"""Token counts by a two-tier lookup on the map side, without shuffling pre-tokens.

The first tier is a broadcast list of frequent pre-tokens, which each worker turns into a compact hash
table of their ids. A vocabulary lists the strings that were most frequent where it was learned, so its
own first entries make that list, and no pass over the corpus is needed. The second tier is the rest of
the same table: a worker encodes any other pre-token when it first meets it and keeps the result.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from apportion.llm.bpe import default_tokenizer, piece_table, share_tokenizer
from apportion.llm.tables import read

FREQUENT_PIECES = 20_000


def frequent_pieces(tokenizer_json: str, size: int = FREQUENT_PIECES) -> list[str]:
    """The letters-only words, with or without a leading blank, among the first `size` vocabulary entries."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = (tokenizer.decode([i]) for i in range(min(size, tokenizer.get_vocab_size())))
    return [t for t in texts if t.isascii() and t.removeprefix(" ").isalpha()]


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", limit: int = 512) -> DataFrame:
    """Add n_bytes, n_tokens and over_limit to every row.

    Counts are those of the tokenizer file at `tokenizer` for the whole text, without added special
    tokens; special strings inside a text count as the library counts them. A null text counts as empty:
    no bytes, no tokens. An existing column of one of the new names is replaced.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer)
    frequent = spark.sparkContext.broadcast(frequent_pieces(shared.value))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = piece_table(shared, frequent)
        for texts in batches:
            runs = [run.counts for run in table.encode(pa.array(texts, pa.large_string()))]
            yield pd.Series(np.concatenate(runs) if runs else [], dtype="int64")

    return docs.withColumns({
        "n_bytes": F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long"), "n_tokens": n_tokens(F.col(text)),
    }).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    return count_tokens(docs, default_tokenizer()).select("doc_id", "n_bytes", "n_tokens", "over_limit")
