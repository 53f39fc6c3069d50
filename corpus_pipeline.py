"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir), works on all that the stage before it kept, and returns a
table. All but the last return the columns of documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.bpe import default_tokenizer
from apportion.llm.mixing import mix_sources
from apportion.llm.near_dedup import near_duplicates
from apportion.llm.packing import pack_documents
from apportion.llm.quality_rules import judge
from apportion.llm.substring_dedup import remove_repeated_passages
from apportion.llm.tables import read
from apportion.session import fresh_output_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge(docs).where("quality.kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, 80 per cent overlap.

    Rows are told apart by id and text, so neither a missing id nor one that several texts share costs a
    text. A row that is there several times, with the same id and text, stays once.
    """
    rows = docs.withColumn("__row_key", F.xxhash64("doc_id", "text"))
    return near_duplicates(rows, key="__row_key").where("kept").select(docs.columns).dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages they share; one that held nothing else goes."""
    cut = remove_repeated_passages(docs).where("text is null or n_removed < n_words or n_words = 0")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated so that large sources weigh less and small ones more, in random order."""
    return mix_sources(docs)


def pack_into_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 1024, related texts together."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicate removal", keep_one_of_each_group),
    ("repeated passage removal", cut_repeated_passages),
    ("source mixing", mix_to_weights),
    ("packing", pack_into_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the folder's documents; each result is written to the shared folder and read back."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
