"""Near duplicates by word shingles, found with SetSketch registers and confirmed on the full sets.

A document's set holds its distinct word shingles. Of each set, every register keeps the
smallest of the elements' hashes on an exponentially spaced, truncated scale: registers of
two sets merge by their maximum, and two sets agree in a register about as often as they
share elements. Runs of registers (bands) are the keys under which sets meet. Documents with
equal sets are reduced to one first.

Sets that meet under a band are compared in two steps, so that a large group of near copies
never yields all its pairs. First each set is compared with a few centres drawn from its band, and
the links found join into components. Then only bands that still hold several components are left,
and there only sets of different components are compared, tile by tile. In both steps the
registers of both sets jointly give the likelihood of each possible similarity, pairs for which
the wanted one is out of the question go, and the full sets of all others decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicframe.llm.simhash import spanning_forest
from clinicframe.llm.words import WordHashes, slices, words
from clinicframe.operators.components import connected_components
from clinicframe.session import stored
from clinicframe.sources.tables import read_table

#: Spacing and rate of the register scale, and its largest value.
BASE, RATE, TOP = 1.001, 20.0, 65_535
#: Bands and registers in each. At a similarity of 0.8 a link shares no band with probability 3e-6.
BANDS, ROWS = 32, 5
#: Log-likelihood by which a pair's best similarity must beat the wanted one to rule it out (5 standard errors).
OUT_OF_QUESTION = 12.5
#: Sets of each band that all its others are compared with first.
CENTRES = 4
#: Most sets, and about as many elements, that a tile holds.
TILE_SETS, TILE_ELEMENTS = 256, 200_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SEEDS = np.random.default_rng(13).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on all bits of x."""
    x = (x ^ (x >> np.uint64(32))) * FACTOR
    x = (x ^ (x >> np.uint64(29))) * FACTOR
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, shingle: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased word shingles; fewer words than a shingle count as one."""
    h = hashes.of(words(text, lower=True))
    if not len(h):
        return h
    n = max(len(h) - shingle + 1, 1)
    joined = np.ones(n, np.uint64)
    for k in range(min(shingle, len(h))):
        joined = joined * FACTOR + h[k:k + n]
    return np.unique(mixed(joined))


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers for each non-empty set."""
    elements = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    least = np.stack([np.minimum.reduceat(elements * seed, starts) for seed in SEEDS], axis=1)
    waits = -np.log1p(-(least + 0.5) * 2.0 ** -64) / RATE
    return np.clip(np.floor(1 - np.log(waits) / np.log(BASE)), 0, TOP).astype(np.uint16)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each row of registers."""
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(sketch), BANDS))
    for k in range(ROWS):
        keys = keys * FACTOR + sketch[:, k::ROWS]
    return mixed(keys).view(np.int64)


def may_link(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of register rows, of sets of n_a and n_b elements, can have the wanted similarity.

    The likelihood of a similarity follows from how many registers are larger in a, larger
    in b and equal, given both sizes.
    """
    wanted = percent / 100
    u, v = (n / (n_a + n_b) for n in (n_a, n_b))
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)

    def larger(share: np.ndarray) -> np.ndarray:
        return -np.log1p(-share * (BASE - 1) / BASE) / np.log(BASE)

    def likelihood(j: np.ndarray) -> np.ndarray:
        p, q = (np.maximum(larger(np.maximum(x, 0)), 1e-12) for x in (u - v * j, v - u * j))
        return above * np.log(p) + below * np.log(q) + (a.shape[1] - above - below) * np.log(np.maximum(1 - p - q, 1e-12))

    best = np.max([likelihood(j) for j in np.linspace(0, wanted, 41)], axis=0)
    fits = np.minimum(n_a, n_b) * 100 >= np.maximum(n_a, n_b) * percent
    return fits & (best - likelihood(wanted) < OUT_OF_QUESTION)


def sketched(docs: DataFrame, shingle: int) -> DataFrame:
    """(id, n_shingles, low, high, sketch) of docs (id, body): size, 128-bit fingerprint and registers of each set."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, "body", 1 << 18):
            sets = [shingle_set(x, shingle, hashes) for x in batch.column("body").to_pylist()]
            filled = [s for s in sets if len(s)]
            rows = iter(registers(filled) if filled else ())
            sketches = [next(rows).tobytes() if len(s) else None for s in sets]
            prints = [np.array([f(s).sum(dtype=np.uint64) for s in sets]).view(np.int64) for f in (mixed, lambda s: mixed(s + FACTOR))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], "int64"), *map(pa.array, prints), pa.array(sketches, "binary")],
                ["id", "n_shingles", "low", "high", "sketch"])

    return docs.select("id", "body").mapInArrow(measured, f"id {_id_type(docs)}, n_shingles long, low long, high long, sketch binary")


def _id_type(rows: DataFrame) -> str:
    return rows.schema["id"].dataType.simpleString()


def _unpacked(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), -1)


def band_members(sets: DataFrame) -> DataFrame:
    """(band, id): the keys under which each set meets others."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(band_keys(_unpacked(batch.column("sketch"))).ravel()),
                                                  batch.column("id").take(pa.array(np.repeat(np.arange(batch.num_rows), BANDS)))], ["band", "id"])

    return sets.select("id", "sketch").mapInArrow(listed, f"band long, id {_id_type(sets)}")


def plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose registers leave the wanted similarity possible."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}")), side)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (_unpacked(batch.column(f"sketch_{side}")) for side in "ab")
                sizes = (batch.column(f"n_{side}").to_numpy() for side in "ab")
                yield batch.select(["a", "b"]).filter(pa.array(may_link(a, b, *sizes, percent)))

    return pairs.select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b").mapInArrow(judged, pairs.select("a", "b").schema)


def shingle_sets(docs: DataFrame, ids: DataFrame, shingle: int) -> DataFrame:
    """(id, held): the full set of each document whose id is in ids."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, "body", 1 << 20):
            sets = [shingle_set(x, shingle, hashes).view(np.int64) for x in batch.column("body").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "held"])

    held = docs.join(ids, "id", "left_semi").select("id", "body").mapInArrow(listed, f"id {_id_type(docs)}, held array<long>")
    return stored(held, "shingle-sets").dropDuplicates(["id"])


def confirmed(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share percent of their union or more."""
    held = shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), shingle)
    both = pairs.join(held.select(F.col("id").alias("a"), F.col("held").alias("held_a")), "a").join(
        held.select(F.col("id").alias("b"), F.col("held").alias("held_b")), "b")
    return both.select("a", "b", F.size(F.array_intersect("held_a", "held_b")).alias("both"), (F.size("held_a") + F.size("held_b")).alias("sizes")).filter(
        F.col("both") * (100 + percent) >= F.col("sizes") * percent).select("a", "b")


def tile_pairs(members: DataFrame, *carried: str) -> DataFrame:
    """(band, held, other): the members (band, id, component, n_shingles, ...) of each band of several components, in pairs of bounded tiles."""
    size = F.greatest(F.count(F.lit(1)) / TILE_SETS, F.sum("n_shingles") / TILE_ELEMENTS)
    bands = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(size).alias("tiles")).filter("low != high")
    tiles = stored(members.join(bands.select("band", "tiles"), "band").groupBy("band", F.expr("pmod(xxhash64(id), tiles)").alias("tile"))
                   .agg(F.collect_list(F.struct("id", "component", "n_shingles", *carried)).alias("held")), "band-tiles")
    return tiles.join(tiles.select("band", F.col("tile").alias("other_tile"), F.col("held").alias("other")), "band").filter(
        "tile <= other_tile").select("band", "held", "other")


def apart(a: pa.StructArray, b: pa.StructArray) -> np.ndarray:
    """Which members of tile a lie in another component than which of tile b."""
    of = np.unique(np.array(a.field("component").to_pylist() + b.field("component").to_pylist()), return_inverse=True)[1]
    return of[:len(a), None] != of[None, len(a):]


def open_members(members: DataFrame, percent: int) -> DataFrame:
    """The members (band, id, component) whose registers let them link to one of another component of their band."""
    size, share = BANDS * ROWS, percent / 100
    least = size * share - 5 * (size * share * (1 - share)) ** 0.5  # equal registers, less 5 standard errors

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                a, b = (batch.column(c)[k].values for c in ("held", "other"))
                x, y = (_unpacked(t.field("sketch")) for t in (a, b))
                near = [j[(y[j] == row).sum(axis=1) >= least] for row, j in zip(x, map(np.flatnonzero, apart(a, b)), strict=True)]
                i, j = np.repeat(np.arange(len(a)), [len(n) for n in near]), np.concatenate(near)
                keep = may_link(x[i], y[j], a.field("n_shingles").to_numpy()[i], b.field("n_shingles").to_numpy()[j], percent)
                for t, found in ((a, np.unique(i[keep])), (b, np.unique(j[keep]))):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), batch.column("band")[k].as_py())), *(
                        t.field(c).take(pa.array(found)) for c in ("id", "component"))], ["band", "id", "component"])

    id_type = _id_type(members)
    return tile_pairs(members, "sketch").mapInArrow(compared, f"band long, id {id_type}, component {id_type}").distinct()


def shared_elements(a: pa.ListArray, b: pa.ListArray, at_once: int = 4096) -> np.ndarray:
    """How many elements each set of a has in common with each set of b."""
    sides = [(x.flatten().to_numpy(), np.repeat(np.arange(len(x)), x.value_lengths().to_numpy())) for x in (a, b)]
    common = np.intersect1d(*(np.unique(elements) for elements, _ in sides))
    counts = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, len(common), at_once):
        some = common[start:start + at_once]
        has = [np.zeros((len(x), len(some)), np.float32) for x in (a, b)]
        for held, (elements, owner) in zip(has, sides, strict=True):
            at = np.minimum(np.searchsorted(some, elements), len(some) - 1)
            known = some[at] == elements
            held[owner[known], at[known]] = 1
        counts += has[0] @ has[1].T
    return counts


def links_between(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect whatever members (band, id, component, n_shingles, held) of different components have the wanted similarity."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                a, b = (batch.column(c)[k].values for c in ("held", "other"))
                sizes = a.field("n_shingles").to_numpy()[:, None] + b.field("n_shingles").to_numpy()[None, :]
                i, j = np.nonzero(apart(a, b) & (shared_elements(a.field("held"), b.field("held")) * (100 + percent) >= sizes * percent))
                x, y = spanning_forest(i, len(a) + j, len(a) + len(b))
                ids = pa.concat_arrays([a.field("id"), b.field("id")])
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(x)), ids.take(pa.array(y))], ["a", "b"])

    id_type = _id_type(members)
    return tile_pairs(members, "held").mapInArrow(compared, f"a {id_type}, b {id_type}")


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, percent: int = 80) -> DataFrame:
    """One row per input row: (id_col, n_shingles, component_id, kept).

    Two texts link when their sets of lower-cased word shingles share at least percent of
    their union. component_id is the smallest id reachable over links, kept says that it is the
    row's own. A text with fewer words than a shingle counts as one shingle; null, empty and blank
    texts have no set and link with nothing. A row without an id links with nothing, has no
    component_id and is kept. Rows that repeat an id must repeat its text and share its verdict.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    marked = stored(sketched(docs, shingle), "set-sketches")
    named = marked.filter("id is not null and n_shingles > 0")
    equal = stored(named.groupBy("low", "high").agg(F.min("id").alias("set_id")), "equal-sets")
    sets = stored(named.join(equal.select(F.col("set_id").alias("id")), "id", "left_semi").dropDuplicates(["id"]).select("id", "n_shingles", "sketch"), "distinct-sets")
    docs = docs.join(equal.select(F.col("set_id").alias("id")), "id", "left_semi")

    bands = band_members(sets)
    drawn = [F.min(F.struct(F.xxhash64("id", F.lit(k)), "id"))["id"] for k in range(CENTRES)]
    shared = bands.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.array(*drawn).alias("centres"))
    members = stored(bands.join(shared.filter("first != last").select("band", "centres"), "band"), "band-members")
    meeting = members.select("id", F.explode("centres").alias("centre")).filter("id != centre")
    stars = plausible(meeting.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct(), sets, percent)
    links = stored(confirmed(stored(stars, "near-candidates"), docs, shingle, percent), "near-links")

    joined = stored(connected_components(links, "a", "b"), "near-components")
    placed = members.join(joined.withColumnRenamed("node", "id"), "id", "left").select("band", "id", F.coalesce("component", "id").alias("component"))
    mixed_bands = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high").select("band")
    open_sets = stored(open_members(placed.join(mixed_bands, "band", "left_semi").join(sets, "id"), percent), "open-members")
    held = shingle_sets(docs, open_sets.select("id").distinct(), shingle).withColumn("n_shingles", F.size("held"))
    rest = links_between(open_sets.join(held, "id"), percent)
    groups = connected_components(links.unionByName(rest), "a", "b").withColumnRenamed("node", "set_id")

    of_set = equal.join(groups, "set_id", "left").select("low", "high", F.coalesce("component", "set_id").alias("component"))
    alone = F.when(F.col("n_shingles") == 0, F.col("id"))
    found = marked.withColumn("known", F.col("id").isNotNull() & (F.col("n_shingles") > 0)).join(
        of_set.withColumn("known", F.lit(True)), ["low", "high", "known"], "left")
    return found.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", alone).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def document_near_copies(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and the smallest document id that its near copies lead to."""
    return near_copy_groups(read_table(spark, warehouse_dir, "documents"))
