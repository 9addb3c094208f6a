"""Near duplicates by SimHash fingerprints, compared exactly in tiles.

Equal fingerprints are reduced to one first. The distinct ones are dealt into tiles by the
population counts of their four 16-bit parts. Two fingerprints within the radius have part
counts that differ by no more than the radius in sum, so only tiles that near each other
meet; within such a pair every fingerprint is compared by exclusive-or and bit count. A
tile pair reports a spanning forest of its links instead of all of them, which joins the
same fingerprints with fewer rows, and the components of all links form the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicframe.llm.words import words
from clinicframe.operators.components import connected_components
from clinicframe.session import stored
from clinicframe.sources.tables import read_table

BITS, PARTS = 64, 4


def fingerprint(text: str | None, shingle: int = 3, at_once: int = 65_536) -> int:
    """Bits set in more than half of the XXH64 hashes (seed 42) of the lower-cased word shingles, as a signed integer."""
    w = words(text, lower=True)
    if not w:
        return 0
    n = max(1, len(w) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, at_once):
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[i:i + shingle]), 42) for i in range(start, min(n, start + at_once))]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(shingle: int = 3):
    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(x, shingle) for x in batch], dtype="int64")

    return of


def spanning_forest(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same of n nodes as the links (i, j), each node to the smallest in its tree."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        before = root.copy()
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        root = root[root]
        if (root == before).all():
            at = np.flatnonzero(root != np.arange(n))
            return at, root[at]


def tile_links(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint pairs that connect whatever in tiles a and b differs in at most radius bits."""
    i, j = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= radius)
    if not len(i):
        return a[:0], a[:0]
    both = np.concatenate([a, b])
    nodes, place = np.unique(both, return_inverse=True)
    x, y = spanning_forest(place[i], place[len(a) + j], len(nodes))
    return nodes[x], nodes[y]


def near_links(distinct: DataFrame, radius: int = 3, tile: int = 1024) -> DataFrame:
    """Links (a, b) between the values of the long column fingerprint that differ in at most radius bits."""
    size = BITS // PARTS
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", size * k).bitwiseAND((1 << size) - 1)) for k in range(PARTS)]
    step = [(size + 2 * radius + 1) ** k for k in range(PARTS)]  # far enough apart that a shifted key is unique
    keyed = distinct.select("fingerprint", sum((c * s for c, s in zip(counts, step, strict=True)), F.lit(0)).cast("long").alias("key"))
    sizes = keyed.groupBy("key").count()  # at most 17 ** 4 keys
    tiles = stored(
        keyed.join(sizes, "key")
        .groupBy("key", F.expr(f"pmod(xxhash64(fingerprint), ceil(count / {tile}))").alias("tile"))
        .agg(F.collect_list("fingerprint").alias("held")), "simhash-tiles")
    shifts = {sum(d * s for d, s in zip(by, step, strict=True))
              for by in product(range(-radius, radius + 1), repeat=PARTS) if sum(map(abs, by)) <= radius}
    near = tiles.select(F.explode(F.array(*[F.lit(s).cast("long") for s in sorted(shifts) if s >= 0])).alias("shift"),
                        (F.col("key") + F.col("shift")).alias("key"), F.col("tile").alias("other_tile"), F.col("held").alias("other"))
    pairs = near.join(tiles, "key").filter("shift > 0 or other_tile <= tile").select("other", "held")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.int64),) * 2]
            sides = [(c.values.to_numpy().view(np.uint64), c.offsets.to_numpy()) for c in batch.columns]
            for k in range(batch.num_rows):
                a, b = (v[o[k]:o[k + 1]] for v, o in sides)
                x, y = tile_links(a, b, radius)
                if len(x):
                    found.append((x.view(np.int64), y.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["a", "b"])

    return pairs.mapInArrow(compared, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per input row: (id_col, fingerprint as 16 hex digits, component_id).

    component_id is the smallest id among all rows reachable over links. Null, empty and
    blank texts have fingerprint zero and link like any other. Rows without an id take
    part but never name a component, unless it has no other. Repeated rows share a component.
    """
    marked = stored(docs.select(F.col(id_col).alias("id"), fingerprints(shingle)(F.col(text_col)).alias("fingerprint")), "simhash-fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash-distinct")
    joined = connected_components(near_links(distinct, radius), "a", "b").withColumnRenamed("node", "fingerprint")
    roots = distinct.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = roots.join(roots.groupBy("component").agg(F.min("first_id").alias("component_id")), "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """The rows of docs that have the smallest id of their group, with all their columns; rows without an id stay."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle, radius)
    return docs.join(groups.filter(F.col(id_col) != F.col("component_id")).select(id_col), id_col, "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id that its near duplicates lead to."""
    return near_duplicate_groups(read_table(spark, warehouse_dir, "documents"))
