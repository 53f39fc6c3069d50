"""Reading corpus tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.session import checkpoint_root

GAP = r"[\x20\x09-\x0D]+"
"""White space between words: space and the control characters TAB to CR."""


def read(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """A table of the folder, with the given columns or all of them."""
    table = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return table.select(*columns) if columns else table


BATCH_BYTES = 8 << 20


def small_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python workers in batches of bounded size.

    The default goes by rows, so long texts would make large batches, which an executor holds several times
    over for each running task.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def keep(df: DataFrame) -> DataFrame:
    """Compute a table once and cut its lineage.

    The rows are written to the checkpoint folder, which all executors share, so a lost executor
    costs nothing but a new read. Spark removes the files once nothing refers to them, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def blocks(total: int, per_block: int) -> int:
    """How many blocks of about `per_block` hold `total`; at least one."""
    return max(1, -(-int(total or 0) // per_block))


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """UTF-8 bytes of a text column over all rows."""
    return docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
