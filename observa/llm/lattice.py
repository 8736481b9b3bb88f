"""Near-duplicate embeddings by lattice hashing, with exact cosines.

Each table projects the unit vectors at random to eight dimensions and decodes them to the nearest
point of the E8 lattice. A vector is filed under its own cell and under the nearest neighbouring
cells. Vectors are compared within each cell, and a pair counts in the first cell that it shares.

Cells hold rounded copies of the vectors, a quarter of their size, with a known bound on the error
of a cosine. The few pairs within that bound of the limit are decided by the vectors themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from observa.llm.grouping import link_components, pair_blocks, whole_cells
from observa.session import ensure_checkpoint_dir
from observa.sources.tables import read_table

TABLES = 12
CELL = 0.33
PROBES = 2
BLOCK_ROWS = 2000
STEPS = 32767


def _nearest_d8(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum: round, then mend the worst coordinate if odd."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(x[odd] - near[odd]).argmax(axis=1)
    near[odd, worst] += np.where(x[odd, worst] >= near[odd, worst], 1, -1)
    return near


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Nearest E8 points, doubled to be integers: D8, or D8 moved by one half."""
    whole, half = _nearest_d8(x), _nearest_d8(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return (2 * np.where(closer[:, None], whole, half)).astype(np.int64)


def lattice_keys(unit: np.ndarray) -> np.ndarray:
    """Cell keys of unit vectors, ``TABLES * (1 + PROBES)`` each.

    Neighbouring cells are found by stepping from the cell's centre through the vector and beyond.
    """
    dims = unit.shape[1]
    random = np.random.default_rng(dims)
    out = []
    for table in range(TABLES):
        axes = random.standard_normal((dims, 8)) / CELL
        x = unit @ axes / np.sqrt(8) + random.random(8)
        centre = nearest_e8(x) / 2
        factors = random.integers(1, 1 << 62, 8) | 1
        for step in (0, 0.6, 1.2)[: 1 + PROBES]:
            away = x - centre
            point = nearest_e8(x + step * away / np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-9))
            out.append(((point + table) * factors).sum(axis=1) >> 32)
    return np.stack(out, axis=1).astype(np.int32)


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length, scaled to length one without overflow."""
    v = np.stack(vectors.to_list())
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def drop_met(near: np.ndarray, earlier: list[np.ndarray]) -> None:
    """Clear the pairs of ``near`` that share one of their ``earlier`` cells, where they were counted."""
    keys, owner = np.concatenate(earlier), np.repeat(np.arange(len(earlier)), [len(e) for e in earlier])
    order = np.argsort(keys, kind="stable")
    groups = np.split(owner[order], np.flatnonzero(np.diff(keys[order])) + 1)
    for members in sorted((g for g in groups if len(g) > 1), key=len, reverse=True):
        near[np.ix_(members, members)] = False
        if not near.any():
            break


def cell_links(rows: pd.DataFrame, cosine: float) -> Iterator[pd.DataFrame]:
    """``id, key, links`` from whole cells of vectors of one length.

    A row with equal ids adds ``links`` to that vector's count. Rows with 0 links connect two vectors, and
    rows without a number are pairs too close to the limit for rounded vectors.
    """
    codes = np.frombuffer(b"".join(rows.code), dtype=np.int16).reshape(len(rows), -1) / STEPS
    margin = 1.01 * np.sqrt(codes.shape[1]) / STEPS
    ids, copies, block, own, earlier = (rows[c].to_numpy() for c in ("id", "copies", "block", "own", "earlier"))
    cell = rows.cell.to_numpy()
    ends = np.append(np.flatnonzero(cell[1:] != cell[:-1]) + 1, len(rows))
    for low, high in zip(np.append(0, ends[:-1]), ends):
        here = slice(low, high)
        cosines = codes[here] @ codes[here].T
        near = cosines >= cosine - margin
        np.fill_diagonal(near, False)
        if not own[low]:
            near &= block[here][:, None] != block[here][None, :]
        if near.any():
            drop_met(near, list(earlier[here]))
        if near.any():
            sure = near & (cosines >= cosine + margin)
            some = sure.any(axis=1)
            yield pd.DataFrame({"id": ids[here][some], "key": ids[here][some], "links": (sure @ copies[here])[some]})
            yield _spanning_links(sure, ids[here])
            a, b = np.nonzero(np.triu(near & ~sure))
            yield pd.DataFrame({"id": ids[here][a], "key": ids[here][b], "links": None})


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` per vector of ``vectors`` (``vec_id``, ``embedding``).

    Vectors that are null, empty, zero or have null or non-finite parts link with nothing, and so do
    vectors of different lengths. Equal vectors are compared once and counted as often as they occur.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("v"))
    usable = (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    classes = (
        rows.where(F.coalesce(usable, F.lit(False)) & F.col("id").isNotNull())
        .groupBy(F.transform("v", lambda x: x + F.lit(0.0)).alias("v")).agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .select(F.col("first").alias("id"), "v", "copies").checkpoint()
    )

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch.v.map(len)):
                unit = unit_vectors(part.v)
                codes = np.rint(unit * STEPS).astype(np.int16)
                yield pd.DataFrame({"id": part.id, "copies": part.copies, "code": [c.tobytes() for c in codes], "keys": [np.unique(k) for k in lattice_keys(unit)]})

    coded = classes.mapInPandas(file, "id long, copies long, code binary, keys array<int>").checkpoint()
    filed = coded.select("id", F.explode("keys").alias("key"))
    shared = filed.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1").select("key", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("blocks"))
    # A vector has a bounded number of cells.
    cells = filed.join(shared, "key").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("key", "blocks"))).alias("cells"))
    dealt = pair_blocks(
        coded.join(cells, "id").select("id", "copies", "code", "cells", F.posexplode("cells").alias("place", "at"))
        .select("id", "copies", "code", F.slice("cells.key", F.lit(1), F.col("place")).alias("earlier"), F.col("at.key").alias("group"), "at.blocks")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_cells(batches):
            for _, part in rows.groupby(rows.code.map(len)):
                yield from cell_links(part, cosine)

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, part in rows.groupby(rows.v.map(len)):
                near = (unit_vectors(part.v) * unit_vectors(part.w)).sum(axis=1) >= cosine
                yield part.loc[near, ["id", "key", "links", "others"]]

    met = dealt.repartition("cell").sortWithinPartitions("cell").mapInPandas(compare, "id long, key long, links long").checkpoint()
    other = classes.select(F.col("id").alias("key"), F.col("v").alias("w"), F.col("copies").alias("others"))
    close = met.where("links is null").select("id", "key").join(classes.withColumnRenamed("copies", "links"), "id").join(other, "key")
    decided = close.select("id", "key", "v", "w", "links", "others").mapInPandas(decide, "id long, key long, links long, others long").checkpoint()
    found = met.where("links is not null").union(decided.select("id", "key", "others")).union(decided.select("key", "id", "links"))
    counts = found.groupBy("id").agg(F.sum("links").alias("near"))
    components = link_components(classes.select("id", "v", "copies"), found).join(counts, "id", "left")
    per_class = components.select(F.transform("v", lambda x: x + F.lit(0.0)).alias("v"), "component", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("links"))
    return rows.withColumn("v", F.transform("v", lambda x: x + F.lit(0.0))).join(per_class, "v", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component", "id")).alias("kept"),
    )


def _spanning_links(near: np.ndarray, ids: np.ndarray) -> pd.DataFrame:
    """Links that connect what the cell's graph connects. Links are counted apart, so these add 0."""
    unseen, out = np.ones(len(ids), dtype=bool), []
    for start in range(len(ids)):
        queue = [start] if unseen[start] else []
        unseen[start] = False
        while queue:
            i = queue.pop()
            new = np.flatnonzero(near[i] & unseen)
            unseen[new] = False
            queue += new.tolist()
            out += [(ids[j], ids[i], 0) for j in new]
    return pd.DataFrame(out, columns=["id", "key", "links"], dtype="int64")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings with their near duplicates."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
