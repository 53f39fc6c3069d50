"""Closest known spellings of names, without comparing every name with every other.

A known name is cut into four parts. Up to three edits leave at least one of them
whole, at most three places from where it was. So only names that share such a
part are compared by edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cut(length: Column, part: Column, parts: int) -> Column:
    """First position of a part, from 0, when a text is cut into ``parts`` of about equal length."""
    return F.floor(length * part / F.lit(parts)).cast("int")


def _keys_of_known(name: Column, parts: int) -> Column:
    """Length, number and text of each part of a name."""
    n = F.length(name)

    def key(i: Column) -> Column:
        start = _cut(n, i, parts)
        return F.struct(n.alias("length"), i.alias("part"), F.substring(name, start + 1, _cut(n, i + 1, parts) - start).alias("text"))

    return F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), key)


def _keys_to_try(name: Column, max_distance: int) -> Column:
    """Every (length, part, text) of a known name that may stand in this name after up to ``max_distance`` edits."""
    parts, n = max_distance + 1, F.length(name)
    shifts = F.sequence(F.lit(-max_distance), F.lit(max_distance))

    def of_length(length: Column) -> Column:
        def of_part(i: Column) -> Column:
            start, size = _cut(length, i, parts), _cut(length, i + 1, parts) - _cut(length, i, parts)
            fits = F.filter(shifts, lambda d: (start + d >= 0) & (start + d + size <= n))
            return F.transform(fits, lambda d: F.struct(length.alias("length"), i.alias("part"), F.substring(name, start + d + 1, size).alias("text")))

        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), of_part))

    lengths = F.sequence(F.greatest(n - max_distance, F.lit(0)), n + max_distance)
    return F.array_distinct(F.flatten(F.transform(lengths, of_length)))


def closest_names(names: DataFrame, known: DataFrame, max_distance: int = 3) -> DataFrame:
    """For each distinct ``name``, the ``known`` names at the smallest edit distance, ties included.

    Names are compared in lower case, character by character; accents and white
    space count. Names with none within ``max_distance`` are left out.
    """
    own = names.select("name").distinct().withColumn("lower", F.lower("name"))
    others = known.select("known").distinct().withColumn("known_lower", F.lower("known"))
    tried = own.select("lower").distinct().select("lower", F.explode(_keys_to_try(F.col("lower"), max_distance)).alias("key"))
    parts = others.select("known_lower").distinct().select("known_lower", F.explode(_keys_of_known(F.col("known_lower"), max_distance + 1)).alias("key"))
    pairs = tried.join(parts, "key").select("lower", "known_lower").distinct()
    near = pairs.withColumn("distance", F.levenshtein("lower", "known_lower", max_distance)).filter(F.col("distance") >= 0)
    least = near.groupBy("lower").agg(F.min("distance").alias("distance"))
    return own.join(near.join(least, ["lower", "distance"]), "lower").join(others, "known_lower").select("name", "known", "distance")
