"""Near-duplicate documents: fast similarity sketches, banding, and links confirmed on full sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.llm.components import components
from reviewflow.llm.stages import keyed, saved, whole_rows, with_keys
from reviewflow.llm.texts import Texts, Windows, Words, by_group, mix, slices
from reviewflow.tables import read_table

BANDS, ROWS = 32, 6
CROWD = 64  # members from which a band's nodes get odd sketches
ODD_BITS = 1024
_UNSET = np.uint64(2**64 - 1)


def shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as (document, hash), sorted; short texts are one shingle."""
    words = Words(texts)
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < width))
    start = np.flatnonzero(np.arange(len(words)) + width <= words.first[1:][words.doc])
    doc = np.concatenate([words.doc[start], short])
    windows = Windows(words.code)
    code = np.concatenate([windows.at(start, width), windows.at(words.first[:-1][short], counts[short])])
    order = by_group(doc, code)
    doc, code = doc[order], code[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (code[1:] != code[:-1])
    return doc[new], code[new]


def sketches(doc: np.ndarray, code: np.ndarray, n_docs: int, size: int) -> np.ndarray:
    """Fast similarity sketches, one row of `size` coordinates per document.

    In each of the first `size` rounds every shingle of a document falls into one random bin with a
    random value; a bin keeps its smallest value of the earliest round that reached it. In the
    following `size` rounds all shingles fall into bin 0, 1, 2 and so on, so every bin is filled at
    last. A document leaves as soon as its bins are full: after one round if it is long.
    Two documents agree in a coordinate with the Jaccard similarity of their sets.
    """
    out = np.full(n_docs * size, _UNSET, dtype=np.uint64)
    base = doc * size
    for turn in range(2 * size):
        if not len(code):
            break
        h = mix(code + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        place = ((h & np.uint64(0xFFFFFFFF)) * np.uint64(size)) >> np.uint64(32) if turn < size else np.uint64(turn - size)
        np.minimum.at(out, base + place.astype(np.int64), np.uint64(turn << 54) | (h >> np.uint64(10)))
        open_ = (out.reshape(n_docs, size) == _UNSET).any(axis=1)[base // size]
        if not open_.all():
            base, code = base[open_], code[open_]
    return out.reshape(n_docs, size)


def band_keys(rows: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per document and band."""
    parts = rows.reshape(len(rows), bands, -1)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407), parts.shape[:2]).copy()
    for k in range(parts.shape[2]):
        key = mix(key + parts[:, :, k])
    return key


def _sketch_rows(width: int, lower: bool, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = Texts(part.column("text"), lower)
            n = len(texts)
            doc, code = shingles(texts, width)
            size = np.bincount(doc, minlength=n)
            sums = np.zeros((2, len(code) + 1), dtype=np.uint64)
            np.cumsum(code, out=sums[0, 1:])
            np.cumsum(mix(code ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1, 1:])
            ends = np.concatenate([[0], np.cumsum(size)])
            marks = sums[:, ends[1:]] - sums[:, ends[:-1]]
            keys = band_keys(sketches(doc, code, n, bands * rows), bands).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(size), pa.array(marks[0].view(np.int64)), pa.array(marks[1].view(np.int64)),
                 pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), pa.array(keys.ravel()))],
                ["doc_id", "text_key", "n_shingles", "mark", "mark2", "bands"],
            )

    return run


def _set_rows(width: int, lower: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = Texts(part.column("text"), lower)
            doc, code = shingles(texts, width)
            ends = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=len(texts)))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column("node"), pa.ListArray.from_arrays(ends, pa.array(code.view(np.int64)))], ["node", "codes"])

    return run


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    side = lambda end: sets.select(F.col("node").alias(end), F.col("codes").alias(f"{end}_codes"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    shared = both.select("a", "b", F.size(F.array_intersect("a_codes", "b_codes")).alias("shared"), (F.size("a_codes") + F.size("b_codes")).alias("total"))
    return shared.filter(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent).select("a", "b")


def _odd_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """1,024 bits per set: whether an odd number of its shingles falls on each."""
    for batch in batches:
        codes = batch.column("codes")
        row = np.repeat(np.arange(batch.num_rows), codes.value_lengths().to_numpy())
        place, count = np.unique(row * ODD_BITS + (mix(codes.flatten().to_numpy().view(np.uint64)) >> np.uint64(54)).astype(np.int64), return_counts=True)
        bits = np.zeros(batch.num_rows * ODD_BITS, dtype=np.uint8)
        bits[place[count % 2 == 1]] = 1
        words = np.packbits(bits).view(np.int64)
        ends = np.arange(0, len(words) + 1, ODD_BITS // 64, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.ListArray.from_arrays(ends, pa.array(words))], ["node", "odd"])


def _with_odd_sketches(met: DataFrame, sets: DataFrame) -> DataFrame:
    """Add odd sketches to the nodes of crowded bands.

    Two sets differ in at least as many shingles as their odd sketches differ in bits. That bounds the
    similarity of two nodes without comparing their sets, and tells most pairs just below the threshold.
    """
    crowded = met.filter(F.col("members") > CROWD).select("node").distinct()
    return met.join(sets.join(crowded, "node").select("node", "codes").mapInArrow(_odd_sketches, "node bigint, odd array<bigint>"), "node", "left")


def _merged(groups: DataFrame, pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The groups (node, component) after joining those that a link among the pairs connects."""
    links = _links(pairs, sets, percent)
    side = lambda end: groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_component"))
    joined = links.join(side("a"), "a").join(side("b"), "b").select(F.col("a_component").alias("a"), F.col("b_component").alias("b"))
    moved = components(joined).select(F.col("node").alias("component"), F.col("component").alias("into"))
    return saved(groups.join(moved, "component", "left").select("node", F.coalesce("into", "component").alias("component")), "groups")


def _with_leaders(met: DataFrame) -> DataFrame:
    """Pairs of each node and the first node of its most crowded band."""
    lead = met.groupBy("band").agg(F.min(F.struct("turn", "node")).alias("lead"))
    home = met.groupBy("node").agg(F.max(F.struct("members", "band")).alias("home")).select("node", F.col("home.band").alias("band"))
    ends = home.join(lead, "band").select("node", F.col("lead.node").alias("lead")).filter("node != lead")
    return ends.select(F.least("node", "lead").alias("a"), F.greatest("node", "lead").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, lower: bool = True, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Group documents whose sets of `width`-word shingles have a Jaccard similarity of `percent` or more.

    Takes columns doc_id and text; returns (doc_id, n_shingles, component_id, kept, text_key), one
    row per input row. component_id is the smallest doc_id reachable over links; the document with that id
    is kept. `lower` lower-cases A-Z; words are runs of anything but ASCII white space.

    Null or empty texts have no shingles and are linked with nothing. Rows with a null doc_id are
    linked with nothing, have no component and are kept. Repeated rows fall into one component.

    Documents with equal sets become one node. Nodes meet where a band of their sketches agrees.
    First each node is compared with one leader, that of its most crowded band, and what is linked
    becomes one component, so a large group of copies costs about one comparison per copy. Then a few
    random members of each band are compared with all others of other components, and further members
    (16 times as many in each round, at last all) with what is still apart. So no link between components
    is missed. Nodes whose odd sketches differ too much for a link are not compared at all.
    """
    return _grouped(docs, width, percent, lower, bands, rows).drop("component")


def _grouped(docs: DataFrame, width: int = 5, percent: int = 80, lower: bool = True, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """The near-duplicates with `component`, which also tells groups apart whose smallest doc_id is the same."""
    found = saved(
        keyed(docs).mapInArrow(_sketch_rows(width, lower, bands, rows), "doc_id bigint, text_key int, n_shingles bigint, mark bigint, mark2 bigint, bands array<bigint>"),
        "sketches",
    )
    mark = ["mark", "mark2", "n_shingles"]
    nodes = (
        found.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*mark)
        .agg(F.min(F.struct("doc_id", "text_key")).alias("least"), F.first("bands").alias("bands"))
        .select(F.xxhash64(*mark).alias("node"), *mark, "least", "bands")
    )
    met = nodes.select("node", "n_shingles", F.explode("bands").alias("band"))
    shared = met.groupBy("band").agg(F.count("*").alias("members")).filter("members > 1")
    met = saved(met.join(shared, "band").withColumn("turn", F.abs(F.xxhash64("node", F.lit(7))) / F.lit(float(2**63))), "bands")
    members = met.select("node").distinct().join(nodes.select("node", F.col("least.doc_id").alias("doc_id"), F.col("least.text_key").alias("text_key")), "node")
    sets = saved(
        keyed(docs).join(members, ["doc_id", "text_key"]).select("node", "text").mapInArrow(_set_rows(width, lower), "node bigint, codes array<bigint>")
        .groupBy("node").agg(F.first("codes").alias("codes")),
        "shingles",
    )
    met = saved(_with_odd_sketches(met, sets), "bands")
    compared = saved(_with_leaders(met), "pairs")
    groups = _merged(members.select("node", F.col("node").alias("component")), compared, sets, percent)
    widest = met.agg(F.max("members")).first()[0] or 0
    differ = sum(F.bit_count(F.col("a_odd")[k].bitwiseXOR(F.col("b_odd")[k])) for k in range(ODD_BITS // 64))
    most = F.floor((F.col("a_size") + F.col("b_size") - F.coalesce(differ, F.lit(0))) / 2)  # shared shingles
    low, high = 0, 4
    while low < widest:
        placed = met.join(groups, "node")
        leaders = placed.filter((F.col("turn") * F.col("members") < high) & (F.col("turn") * F.col("members") >= low))
        side = lambda rows, end: rows.select("band", *(F.col(c).alias(f"{end}_{name}") for c, name in [("node", "node"), ("component", "component"), ("turn", "turn"), ("n_shingles", "size"), ("odd", "odd")]))
        pairs = (
            side(leaders, "a").join(side(placed, "b"), "band")
            .filter((F.col("a_component") != F.col("b_component")) & (F.col("a_turn") < F.col("b_turn")))
            .filter(most * 100 >= (F.col("a_size") + F.col("b_size") - most) * percent)
            .select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b")).distinct()
        )
        # A pair can meet in several bands, and so in several rounds.
        pairs = saved(pairs.join(compared, ["a", "b"], "left_anti"), "pairs")
        groups = _merged(groups, pairs, sets, percent)
        compared = compared.unionByName(pairs)
        low, high = high, high * 16
    named = nodes.select("node", *mark, F.col("least.doc_id").alias("first_id")).join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(lowest, "component").select(*mark, "component_id", "component")
    ids = found.select("doc_id", "text_key", *mark)
    return ids.join(named, mark, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
        "text_key",
        F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component"),
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one row of each group of near-duplicates, also where rows repeat an id.

    Rows without an id or without words are in no group and all stay.
    """
    found = saved(_grouped(docs).select("doc_id", "text_key", "kept", "component"), "near-duplicates")
    kept = found.filter("kept AND component IS NOT NULL")
    repeated = kept.groupBy("component").agg(F.min("text_key").alias("first"), F.count("*").alias("rows")).filter("rows > 1")
    repeated = saved(kept.join(repeated, "component").select("doc_id", "text_key", (F.col("text_key") == F.col("first")).alias("stays")).distinct(), "repeated-rows")
    row = ["doc_id", "text_key"]
    one_each = whole_rows(docs).join(repeated.filter("stays").select(*row), row, "left_semi").dropDuplicates(row).select("row.*")
    return with_keys(docs, found.filter("NOT kept").select(*row).union(repeated.select(*row)), "left_anti").unionByName(one_each)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that share 85% of their 3-word shingles, with the one of each group that stays."""
    return near_duplicates(read_table(spark, base_dir, "documents"), width=3, percent=85).drop("text_key")
