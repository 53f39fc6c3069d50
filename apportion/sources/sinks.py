"""Writers for result tables.

Results are written as Parquet (or CSV for hand-off) with Spark's own
writers, so every executor writes its partitions in parallel and the
commit protocol publishes a table only when all tasks succeeded.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
MOST_OPEN_FILES = 4
"""Files that one task writes side by side; rows of further values are sorted first."""


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` to ``path``, replacing an earlier table there."""
    w = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        w = w.option("header", "true")
    w.save(path)
    return path


def write_partitioned(df: DataFrame, path: str, column: str, values: Iterable) -> str:
    """Write ``df`` partitioned by ``column`` and replace the partitions of all ``values`` whole.

    A value without rows leaves an empty partition, so a rerun that yields
    nothing for a period also removes what an earlier run wrote there. Other
    partitions are untouched.
    """
    values = list(values)
    seen = Observation()
    counted = df.observe(seen, *[F.count_if(F.col(column) == v).alias(f"n{i}") for i, v in enumerate(values)])
    # With a file open for each value, a task needn't hold and sort its rows before it writes them.
    conf, before = df.sparkSession.conf, df.sparkSession.conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, max(int(before), min(len(values), MOST_OPEN_FILES)))
    try:
        (
            counted.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(path)
        )
    finally:
        conf.set(OPEN_FILES, before)
    empty = df.sparkSession.createDataFrame([], df.drop(column).schema)
    for i, v in enumerate(values):
        if not seen.get[f"n{i}"]:
            empty.write.mode("overwrite").parquet(f"{path}/{column}={v}")
    return path


def write_bundle(
    tables: Mapping[str, DataFrame], root: str, values: Iterable, column: str = "period"
) -> dict[str, str]:
    """Write several named results, one dataset per name, replacing the partitions of ``values``."""
    root, values = root.rstrip("/"), list(values)
    return {name: write_partitioned(df, f"{root}/{name}", column, values) for name, df in tables.items()}
