"""Near-duplicate documents by SetSketch registers, verified on full shingle sets.

1. Every text becomes its set of word shingles, a fingerprint of that set and its
   SetSketch registers. Texts with equal sets form one class, so thousands of exact
   copies cost no more than one text from here on.
2. Runs of registers (bands) are keys that similar classes share. Every class joins the
   cell of the least class it shares a key with. Cells are cut into chunks of bounded size,
   and the least class is compared in each of them, so near copies of one text meet in it
   however many there are, at a cost in proportion to their number.
3. A key stays open if its classes lie in several chunks and are not linked yet. The classes
   of an open key are compared with one another, but not within the largest linked part.
   Classes that share no key are never compared, so a long chain costs its length.
4. Components of the confirmed links are the groups.

A comparison sets pairs aside whose most likely similarity is far too low, and does the
rest on full sets by one matrix product.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from collections.abc import Iterator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_arrow, save_and_read
from .components import connected_components
from .setsketch import bands_for, estimate_similarity, registers_of, shingle_sets

BAND_WIDTH = 6
#: Shingles in one chunk of classes; bounds the memory of a comparison.
BLOCK_SHINGLES = 150_000


def sketch_documents(docs: DataFrame, shingle_words: int, registers: int) -> DataFrame:
    """doc_id, n_shingles, two 64-bit fingerprints of the set, registers."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                sets, before = shingle_sets(rows.column("text"), shingle_words)
                total, product = np.zeros((2, len(sets) + 1), np.uint64)
                np.cumsum(sets, out=total[1:])
                np.cumsum((sets ^ (sets >> np.uint64(29))) * (sets | np.uint64(1)), out=product[1:])
                sketches = registers_of(sets, before, registers).astype("<u2")
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(before)),
                     pa.array((total[before[1:]] - total[before[:-1]]).view(np.int64)),
                     pa.array((product[before[1:]] - product[before[:-1]]).view(np.int64)),
                     pa.array([x.tobytes() for x in sketches], pa.binary())],
                    ["doc_id", "n_shingles", "print_a", "print_b", "registers"])

    return map_arrow(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), sketch, "doc_id long, n_shingles long, print_a long, print_b long, registers binary")


def _similar(sets: list[np.ndarray], sketches: np.ndarray, first: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Pairs at the threshold or above; with two blocks (``first`` mixed) only pairs across them."""
    n, sizes = len(sets), np.array([len(x) for x in sets])
    across = not first.all()
    rows, cols = (np.flatnonzero(first), np.flatnonzero(~first)) if across else (np.arange(n), np.arange(n))
    # Five standard deviations below the threshold: a pair that could be a link is never set aside.
    floor = threshold - 5 * math.sqrt(threshold * (1 - threshold) / sketches.shape[1])
    likely = np.zeros((len(rows), len(cols)), bool)
    for i, r in enumerate(rows):
        other = np.flatnonzero((np.minimum(sizes[r], sizes[cols]) >= threshold * np.maximum(sizes[r], sizes[cols]))
                               & (across | (cols > r)))
        if len(other):
            own = np.broadcast_to(sketches[r], (len(other), sketches.shape[1]))
            likely[i, other] = estimate_similarity(own, sketches[cols[other]], sizes[r], sizes[cols[other]]) >= floor
    rows, cols, likely = rows[likely.any(1)], cols[likely.any(0)], likely[likely.any(1)][:, likely.any(0)]
    if not len(rows):
        return []
    members = np.unique(np.concatenate([rows, cols]))
    place = np.searchsorted(members, np.arange(n))
    _, shingle, count = np.unique(np.concatenate([sets[i] for i in members]), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(members)), sizes[members])
    common = np.zeros((len(rows), len(cols)), np.float32)
    shared = np.cumsum(count > 1) - 1
    keep = count[shingle] > 1
    owner, shingle = owner[keep], shared[shingle[keep]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    for low in range(0, int(shared[-1]) + 1, 4096):  # columns of the incidence matrix, in slices
        a, b = np.searchsorted(shingle, (low, low + 4096))
        present = np.zeros((len(members), 4096), np.float32)
        present[owner[a:b], shingle[a:b] - low] = 1
        common += present[place[rows]] @ present[place[cols]].T
    i, j = np.nonzero(likely)
    i, j = rows[i], cols[j]
    both = np.rint(common[likely]).astype(np.int64)
    # Whole numbers decide, so a pair exactly at the threshold is a link, however long its texts.
    found = both * 10_000 >= round(threshold * 10_000) * (sizes[i] + sizes[j] - both)
    return list(zip(i[found].tolist(), j[found].tolist()))


def _spanning(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Links enough to connect what the pairs connect: fewer than members."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for a, b in pairs:
        if root(a) != root(b):
            parent[root(a)] = root(b)
            kept.append((a, b))
    return kept


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when the Jaccard similarity of their sets of ``shingle_words``-word
    shingles (white-space words, A-Z as a-z; a shorter text is one shingle) is at least
    ``threshold``. ``component_id`` is the least doc_id reachable over links; ``kept`` marks that
    document. Null, empty and blank texts have no shingles and no links. Rows that share a doc_id
    are one document. A null doc_id belongs to no group and is kept. Other columns are ignored.
    """
    bands = bands_for(threshold, BAND_WIDTH)
    registers = bands * BAND_WIDTH
    sketches = save_and_read(sketch_documents(docs, shingle_words, registers), "sketches")
    named = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    same = ["n_shingles", "print_a", "print_b"]
    classes = save_and_read(named.groupBy(*same).agg(F.min("doc_id").alias("first_id"),
                                                     F.min_by("registers", "doc_id").alias("registers")), "classes")
    width = 2 * BAND_WIDTH
    keys = classes.select("first_id", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda i: F.xxhash64(i, F.substring(F.col("registers"), i * width + 1, F.lit(width))))).alias("key"))
    hubs = keys.groupBy("key").agg(F.min("first_id").alias("hub"), F.max("first_id").alias("last")).where("hub <> last")
    shared = save_and_read(keys.join(hubs.select("key", "hub"), "key"), "shared-keys")
    chunks = save_and_read(_chunks(shared, classes), "chunks")
    near_hub = save_and_read(confirm_links(docs, classes, chunks.select(
        F.col("cell").alias("unit"), "first_id", F.lit(0).alias("side"),
        F.transform("chunks", lambda i: F.struct(i.alias("low"), i.alias("high"))).alias("meetings")),
        shingle_words, threshold), "links")
    across = confirm_links(docs, classes, _open_keys(shared, chunks, connected_components(near_hub), classes),
                           shingle_words, threshold)

    # Where ids repeat with different texts, their classes belong together.
    member = named.join(classes.select(*same, "first_id"), same).select("doc_id", "n_shingles", "first_id")
    repeated = (member.groupBy("doc_id").agg(F.min("first_id").alias("a"), F.max("first_id").alias("last"))
                .where("a <> last").select("doc_id", "a"))
    links = near_hub.union(across).union(
        member.join(repeated, "doc_id").select("a", F.col("first_id").alias("b")).where("a <> b"))
    groups = connected_components(links).select(F.col("node").alias("first_id"), "component")
    placed = member.join(groups, "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    alone = sketches.where("doc_id IS NULL OR n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return placed.union(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _chunks(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """cell, first_id, chunks: where each class is compared first. The class that names the cell is in all of its chunks."""
    homes = shared.groupBy("first_id").agg(F.min("hub").alias("cell"))
    members = homes.where("first_id <> cell").union(homes.select("cell", "cell").distinct())
    sized = members.join(classes.select("first_id", "n_shingles"), "first_id")
    cells = sized.groupBy("cell").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("n"))
    return members.join(cells, "cell").select("cell", "first_id", F.when(
        F.col("first_id") == F.col("cell"), F.sequence(F.lit(0), F.col("n") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("first_id"), F.col("n")).cast("int"))).alias("chunks"))


def _open_keys(shared: DataFrame, chunks: DataFrame, groups: DataFrame, classes: DataFrame) -> DataFrame:
    """Meetings of the classes whose shared key is not settled by the chunks: unit, first_id, side, meetings.

    The largest linked group of a key (by shingles) has blocks 0, 1, ... and the other classes blocks -1, -2, ...;
    every block of the others meets all blocks. Keys with the same classes count once.
    """
    # A class that names a cell may live in another; one place is enough to tell whether a key's classes have met.
    home = chunks.groupBy("first_id").agg(F.min(F.struct("cell", F.element_at("chunks", 1).alias("chunk"))).alias("home"))
    placed = home.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "first_id", F.xxhash64("home.cell", "home.chunk").alias("place"), F.coalesce("component", "first_id").alias("part"))
    held = shared.select("key", "first_id").join(placed, "first_id")
    open_ = (held.groupBy("key").agg(
        F.min("place").alias("p"), F.max("place").alias("q"), F.min("part").alias("a"), F.max("part").alias("b"),
        F.min("first_id").alias("least"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("first_id")).alias("print"))
        .where("p <> q AND a <> b").groupBy("least", "n", "print").agg(F.min("key").alias("key")).select("key"))
    members = save_and_read(held.join(open_, "key").join(classes.select("first_id", "n_shingles"), "first_id")
                            .select("key", "first_id", "part", "n_shingles"), "open-keys")
    parts = members.groupBy("key", "part").agg(F.sum("n_shingles").alias("size"))
    units = parts.groupBy("key").agg(F.sum("size").alias("total"), F.max(F.struct("size", "part")).alias("main")).select(
        "key", F.col("main.part").alias("main"), (F.col("total") <= BLOCK_SHINGLES).alias("small"),
        F.ceil(F.col("main.size") / BLOCK_SHINGLES).cast("int").alias("mains"),
        F.ceil((F.col("total") - F.col("main.size")) / BLOCK_SHINGLES).cast("int").alias("others"))
    deal = lambda n: F.pmod(F.xxhash64("first_id"), F.col(n)).cast("int")
    side = F.when(F.col("small"), 0).when(F.col("part") == F.col("main"), deal("mains")).otherwise(-1 - deal("others"))
    others = F.sequence(-F.col("others"), F.lit(-1))
    met = (F.when(F.col("small"), F.array(F.lit(0))).when(F.col("side") >= 0, others)
           .otherwise(F.concat(others, F.sequence(F.lit(0), F.col("mains") - 1))))
    return members.join(units, "key").withColumn("side", side).select(
        F.col("key").alias("unit"), "first_id", "side", F.transform(met, lambda i: F.struct(
            F.least("side", i).alias("low"), F.greatest("side", i).alias("high"))).alias("meetings"))


def confirm_links(docs: DataFrame, classes: DataFrame, places: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Links (a, b) confirmed on full sets, enough of them to connect each group.

    ``places`` has unit, first_id, side and meetings (low, high). The classes of one meeting are compared: all with
    one another if they are of one side, else those of one side with those of the other.
    """
    dealt = places.join(classes.select("first_id", "print_a", "registers"), "first_id")
    # Only classes that share keys are needed; the smaller side is hashed, texts are not sorted.
    texts = docs.select(F.col("doc_id").cast("long").alias("first_id"), F.col("text").cast("string"))
    rows = (texts.join(dealt.hint("shuffle_hash"), "first_id")
            .withColumn("meeting", F.explode("meetings"))
            .select("first_id", "text", "unit", "side", "print_a", "registers", "meeting.low", "meeting.high"))

    def compare(table: pa.Table) -> pa.Table:
        # An id that stands for two texts is compared by the one its class was made from.
        ids = table.column("first_id").to_numpy()
        found, before = shingle_sets(table.column("text"), shingle_words)
        sets = [found[before[i]:before[i + 1]] for i in range(len(ids))]
        own = np.array([int(x.sum(dtype=np.uint64)) == int(p) % (1 << 64) for x, p in
                        zip(sets, table.column("print_a").to_numpy())])
        _, once = np.unique(np.where(own, ids, -1), return_index=True)
        once = once[own[once]]
        if len(once) < 2:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        sketches = np.stack([np.frombuffer(table.column("registers")[int(i)].as_py(), "<u2") for i in once])
        side = table.column("side").to_numpy()[once]
        pairs = _spanning(_similar([sets[i] for i in once], sketches, side == side.min(), threshold))
        ids = ids[once]
        return pa.table({"a": pa.array([ids[i] for i, _ in pairs], pa.int64()),
                         "b": pa.array([ids[j] for _, j in pairs], pa.int64())})

    return rows.groupBy("unit", "low", "high").applyInArrow(compare, "a long, b long")
