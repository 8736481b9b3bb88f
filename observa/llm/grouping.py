"""Candidate groups from shared keys, and their comparison in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from observa.operators.graph import connected_components
from observa.session import ensure_checkpoint_dir


def shared_cells(keys: DataFrame) -> DataFrame:
    """``id, key`` rows of the keys that several ids have; of keys with the same ids only one is left.

    Every two ids that share a key still share one. Ids that are much alike share most of their keys, so few rows are left.
    """
    keys = keys.repartition("key")
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "id")) for seed in (1, 2)]
    shared = keys.groupBy("key").agg(F.count("*").alias("n"), F.struct(F.min("id"), F.max("id"), F.count("*"), *hashes).alias("ids")).where("n > 1")
    return keys.join(shared.groupBy("ids").agg(F.min("key").alias("key")).select("key"), "key").select("id", "key")


def candidate_groups(keys: DataFrame) -> DataFrame:
    """``id, group`` for ids that share a key, directly or through others, from ``id, key`` rows.

    An id is linked to the smallest id it shares a key with, and only that one is linked to the smallest
    ids of the other keys. Ids that share many keys then have few links, as most have the same smallest id.
    """
    smallest = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    # An id has a bounded number of keys.
    met = keys.join(smallest, "key").groupBy("id").agg(F.min("first").alias("low"), F.collect_set("first").alias("firsts"))
    links = met.select("id", F.col("low").alias("key")).union(met.select("low", "firsts").distinct().select("low", F.explode("firsts"))).distinct()
    return connected_components(links, "id", "key").select("id", F.col("component").alias("group"))


def in_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """Rows of ``members`` (with ``id, group``) dealt to tasks that each compare two blocks.

    Adds ``cell``, the task's key, and ``block``. A group of up to ``block_rows`` rows is one
    cell. A larger one is cut into blocks and every two blocks meet in one cell: compare rows of
    different blocks there, and rows of one block where ``own`` is true.
    """
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    return pair_blocks(members.join(sizes, "group"))


def pair_blocks(members: DataFrame) -> DataFrame:
    """``in_blocks`` for members that hold the number of ``blocks`` of their group."""
    dealt = members.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return dealt.withColumn("cell", F.concat_ws(":", "group", low, high)).withColumn("own", low == high).drop("blocks", "other")


def whole_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of batches sorted by ``cell``, cut anew so that no cell is spread over two."""
    held = None
    for rows in batches:
        rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
        last = rows.cell.to_numpy() == rows.cell.iat[-1]
        held = rows[last]
        if not last.all():
            yield rows[~last]
    if held is not None:
        yield held


def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each cell from batches that are sorted by ``cell``."""
    held: list[pd.DataFrame] = []
    for rows in batches:
        for cell, part in rows.groupby("cell", sort=False):
            if held and held[0].cell.iat[0] != cell:
                yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0].reset_index(drop=True)
                held = []
            held.append(part)
    if held:
        yield pd.concat(held, ignore_index=True)


def compare_cells(dealt: DataFrame, compare, schema: str) -> DataFrame:
    """Apply ``compare(rows) -> DataFrame`` to every cell, many small cells per task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in cells(batches):
            if len(rows) > 1:
                yield compare(rows)

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInPandas(run, schema)


def link_components(ids: DataFrame, links: DataFrame) -> DataFrame:
    """``id, component`` (smallest id reachable) for all ``ids``, from ``id, key`` links between ids."""
    ensure_checkpoint_dir(ids.sparkSession)
    both = links.select("id", "key").union(links.select(F.col("key").alias("id"), "key"))
    found = connected_components(both, "id", "key")
    return ids.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
