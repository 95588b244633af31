"""Documents whose word n-gram sets have a Jaccard similarity above a threshold.

PartEnum signatures find the candidates. Set sizes fall into bands such that similar sets
lie in the same or in neighbouring bands, and a pair of bands bounds by `k` the number of
n-grams in which two similar sets of theirs can differ. The n-gram domain is divided into
(k+1)/2 groups of three parts. Some group then holds at most one difference, so at least
two of its three parts are equal in both sets, and a signature of every two of the three
is shared. Large sets need only the first `GROUPS` groups: each has an even chance to hold
at most one difference, so two sets exactly at a threshold of 0.8 miss each other with a
probability of 3 in 100 million, and more similar ones far more rarely. `most_groups=None`
uses all groups and misses none, at about twice the signatures.

Of the sets that share a signature the least digest leads. All sets that one leader met
form a cluster, and every similar pair lies in some cluster. Clusters are compared exactly,
in blocks of bounded size, by products of 0/1 matrices; a block reports only the links that
join its components, so large groups of copies never become lists of pairs.

A large cluster is compared in two steps. First each of its blocks meets one block of
pivots, which costs time in proportion to the cluster and joins nearly all that belongs
together. Then only sets that still lie in different components meet. A large group of near
copies is one component by then, so its sets are not all compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_rates.llm.components import connected_components
from cohort_rates.llm.text import Words, mix, sequence_hashes, words
from cohort_rates.llm.work import text_blocks, text_of, written

SHINGLE_WORDS = 5
SIMILARITY = (4, 5)  # at least 4/5 of the union is shared
GROUPS = 24
DIVISIONS = 8  # small sets use few groups, so they are divided anew up to so many times
CLUSTER_BLOCK = 512
_PAIRS = ((0, 1), (0, 2), (1, 2))


def shingle_sets(found: Words, length: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram."""
    grams = sequence_hashes(found.hashes, length)
    sets = []
    for start, end in zip(found.offsets[:-1], found.offsets[1:]):
        n = end - start
        if n >= length:
            sets.append(np.unique(grams[start : end - length + 1]))
        else:
            sets.append(sequence_hashes(found.hashes[start:end], n) if n else np.zeros(0, np.uint64))
    return sets


def size_bands(similarity: tuple[int, int] = SIMILARITY, largest: int = 1 << 40) -> np.ndarray:
    """The least set size of each band; sizes a <= b with a >= similarity * b are at most one band apart."""
    part, whole = similarity
    bands = [1]
    while bands[-1] <= largest:
        bands.append(bands[-1] * whole // part + 1)
    return np.array(bands)


def signatures(
    sets: list[np.ndarray], similarity: tuple[int, int] = SIMILARITY, most_groups: int | None = GROUPS
) -> list[np.ndarray]:
    """PartEnum signatures of each set, from all its groups if `most_groups` is None.

    Sets that can only match equal ones may have none.
    """
    part, whole = similarity
    bands = size_bands(similarity)
    sizes = np.array([len(s) for s in sets])
    owner, grams = np.repeat(np.arange(len(sets)), sizes), np.concatenate([*sets, np.zeros(0, np.uint64)])
    found: list[list[np.ndarray]] = [[] for _ in sets]
    for shift in (0, 1):
        band = np.searchsorted(bands, sizes, side="right") - 1 + shift
        largest = bands[np.maximum(band, 0) + 1] - 1
        groups = np.maximum(1, (2 * largest * (whole - part) // (whole + part) + 2) // 2)
        divisions = np.where(sizes > 0, np.clip(GROUPS // groups, 1, DIVISIONS), 0)
        used = most_groups or int(groups.max(initial=1))
        for division in range(int(divisions.max(initial=0))):
            on = (divisions > division)[owner]
            seed = mix(band.astype(np.uint64) * np.uint64(64) + np.uint64(division))
            which, gram = owner[on], mix(grams[on] ^ seed[owner[on]])
            place = ((gram >> np.uint64(32)) * (3 * groups[which]).astype(np.uint64)) >> np.uint64(32)
            near = place < 3 * used
            which, gram, place = which[near], gram[near], place[near].astype(np.int64)
            key, n = which * (3 * used) + place, len(sets) * 3 * used
            gram = mix(gram)  # parts are compared by the sum of their n-grams' hashes
            low = np.bincount(key, (gram & np.uint64(0xFFFFFFFF)).astype(float), n).astype(np.uint64)
            high = np.bincount(key, (gram >> np.uint64(32)).astype(float), n).astype(np.uint64)
            parts = (mix(low) + high).reshape(len(sets), used, 3)
            filled = np.bincount(key, minlength=n).reshape(len(sets), used, 3) > 0
            for i, (a, b) in enumerate(_PAIRS):
                tag = seed[:, None] + np.arange(i, 3 * used, 3, dtype=np.uint64)[None, :]
                signature = mix(mix(parts[:, :, a] + tag) + parts[:, :, b])
                some = filled[:, :, a] | filled[:, :, b]
                for d in np.flatnonzero(divisions > division):
                    found[d].append(signature[d][some[d]])
    return [np.unique(np.concatenate([*f, np.zeros(0, np.uint64)])) for f in found]


def _digest(grams: np.ndarray) -> int:
    """A 64-bit digest of a set, as a signed integer."""
    total = mix(np.array([np.sum(mix(grams ^ np.uint64(0x5851F42D4C957F2D))) + np.uint64(len(grams))], np.uint64))
    return int(total.view(np.int64)[0])


def _signed_sets(length: int, similarity: tuple[int, int], most_groups: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            sets = shingle_sets(words(batch.column("text"), lower=True), length)
            signed = signatures(sets, similarity, most_groups)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_digest(s) for s in sets], pa.int64()),
                    pa.array([s.view(np.int64) for s in signed], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "digest", "signatures"],
            )

    return run


def _raw_sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            sets = shingle_sets(words(batch.column("text"), lower=True), length)
            yield pa.RecordBatch.from_arrays(
                [pa.array([_digest(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["digest", "grams"],
            )

    return run


def linked(sets: list[np.ndarray], similarity: tuple[int, int] = SIMILARITY) -> np.ndarray:
    """For each set, the least place of a set it is joined to by links among `sets`."""
    part, whole = similarity
    sizes = np.array([len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), uses[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column.max(initial=-1)) + 1, 4096):
        a, b = np.searchsorted(column, (first, first + 4096))
        has = np.zeros((len(sets), min(4096, int(column[b - 1]) - first + 1)), np.float32)
        has[row[a:b], column[a:b] - first] = 1
        common += has @ has.T
    links = whole * common >= part * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(links, True)
    root = np.arange(len(sets))
    while True:
        least = np.where(links, root[None, :], len(sets)).min(1)
        if (least == root).all():
            return root
        root = least


def _cluster_links(similarity: tuple[int, int]):
    def run(table: pa.Table) -> pa.Table:
        digests, first = np.unique(table.column("digest").to_numpy(), return_index=True)
        grams = table.column("grams").combine_chunks()
        root = linked([np.frombuffer(grams[int(i)].as_py(), np.uint64) for i in first], similarity)
        joined = root != np.arange(len(root))
        return pa.table({"a": digests[joined], "b": digests[root[joined]]})

    return run


def _blocks_of(count: str) -> Column:
    return F.ceil(F.col(count) / CLUSTER_BLOCK).cast("int")


def _part(blocks: str) -> Column:
    return F.pmod(F.xxhash64("digest"), F.col(blocks)).cast("int")


def _pivot_meetings(met: DataFrame) -> DataFrame:
    """(leader, meeting, digest): each block of a cluster with the cluster's first block."""
    sizes = met.groupBy("leader").agg(F.count("*").alias("size")).select("leader", _blocks_of("size").alias("blocks"))
    others = F.sequence(F.least(F.lit(1), F.col("blocks") - 1), F.col("blocks") - 1)
    meeting = F.explode(F.when(F.col("part") > 0, F.array("part")).otherwise(others).cast("array<string>"))
    placed = met.join(sizes, "leader").withColumn("part", _part("blocks"))
    return placed.select("leader", meeting.alias("meeting"), "digest")


def _meetings_across(met: DataFrame, roots: DataFrame) -> DataFrame:
    """(leader, meeting, digest): blocks of large clusters that can still hold unlinked similar sets.

    A component of more than a block's size has blocks of its own, which never meet each
    other; a cluster's smaller components share blocks.
    """
    rooted = met.join(roots, met["digest"] == roots["node"], "left")
    rooted = rooted.select("leader", "digest", F.coalesce("root", "digest").alias("root"))
    components = rooted.groupBy("leader", "root").agg(F.count("*").alias("size"))
    clusters = components.groupBy("leader").agg(F.sum("size").alias("all"), F.count("*").alias("components"))
    clusters = clusters.where((F.col("all") > CLUSTER_BLOCK) & (F.col("components") > 1)).select("leader")
    own = F.when(F.col("size") > CLUSTER_BLOCK, F.col("root").cast("string")).otherwise("shared")
    components = written(components.join(clusters, "leader").withColumn("home", own), "open-components")

    homes = components.groupBy("leader", "home").agg(F.sum("size").alias("size"))
    homes = homes.select("leader", "home", _blocks_of("size").alias("blocks"))
    blocks = homes.select("leader", "home", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"))
    left, right = (blocks.select("leader", F.struct("home", "part").alias(side)) for side in ("i", "j"))
    apart = (F.col("i.home") != F.col("j.home")) | (F.col("i.home") == "shared")
    pairs = left.join(right, "leader").where((F.col("i") <= F.col("j")) & apart)
    meeting = F.to_json(F.struct("i", "j")).alias("meeting")
    sides = pairs.select("leader", meeting, F.explode(F.array_distinct(F.array("i", "j"))).alias("side"))
    sides = sides.select("leader", "meeting", "side.home", "side.part")

    placed = rooted.join(components.select("leader", "root", "home"), ["leader", "root"]).join(homes, ["leader", "home"])
    placed = placed.select("leader", "home", _part("blocks").alias("part"), "digest")
    return placed.join(sides, ["leader", "home", "part"]).select("leader", "meeting", "digest")


def _links(meetings: DataFrame, sets: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """The links (a, b) that join the components of each meeting's sets."""
    grouped = meetings.join(sets, "digest").groupBy("leader", "meeting")
    return grouped.applyInArrow(_cluster_links(similarity), "a long, b long")


def similar_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = SHINGLE_WORDS,
    similarity: tuple[int, int] = SIMILARITY,
    most_groups: int | None = GROUPS,
) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id.

    A document's set holds its distinct runs of `length` words, A-Z lower-cased; a shorter
    text is one run. component_id is the least id among the documents reachable over links.
    A null text, or one without words, has an empty set and links with nothing. Rows
    without an id take part but never name a component that has an id; repeated rows link
    with each other; an empty table gives no rows. Other columns are ignored.
    """
    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), text_of(docs, text_column).alias("text"))
    schema = "doc_id long, n_shingles long, digest long, signatures array<long>"
    signed = written(rows.mapInArrow(_signed_sets(length, similarity, most_groups), schema), "signed-sets")

    each = signed.select("digest", F.explode("signatures").alias("signature"))
    leaders = each.groupBy("signature").agg(F.min("digest").alias("leader"), F.max("digest").alias("other"))
    leaders = leaders.where("leader < other").select("signature", "leader")
    met = written(each.join(leaders, "signature").select("leader", "digest").distinct(), "clusters")

    # The texts of one document for each set that met another.
    classes = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    wanted = classes.join(met.select("digest").distinct(), "digest", "left_semi").select("first_id").distinct()
    texts = rows.join(wanted, rows["doc_id"].eqNullSafe(wanted["first_id"]), "left_semi").select("text")
    sets = texts.mapInArrow(_raw_sets(length), "digest long, grams binary")

    sets = written(sets, "sets")
    links = _links(_pivot_meetings(met), sets, similarity)
    roots = written(connected_components(links), "pivot-components")
    crossing = _links(_meetings_across(met, roots), sets, similarity)
    roots = connected_components(roots.toDF("a", "b").unionByName(crossing))

    named = classes.join(roots, classes["digest"] == roots["node"], "left")
    named = named.select("digest", "first_id", F.coalesce("root", "digest").alias("root"))
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = named.join(least, "root").select("digest", "component_id")
    return signed.join(components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def drop_similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of `docs` that carry their component's least id, with all their columns.

    Rows that share an id, or have none, cannot be told apart: they all stay if one does.
    """
    found = similar_documents(docs, id_column, text_column)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("__id")).distinct()
    return docs.join(kept, docs[id_column].eqNullSafe(kept["__id"]), "left_semi")
