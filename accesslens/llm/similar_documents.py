"""Similarity join of documents on their word shingles, and the groups it forms.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.8.  No link between different texts is lost:

1. Equal sets are one node, known by a fingerprint.  In any global order of
   shingles, two linked sets share one of the first fifth of their shingles;
   those are the keys.  Shingles that many documents hold come last in the
   order, so a license text seldom becomes a key.
2. Each set is first held against the set with the smallest fingerprint that
   shares most keys with it.  That already joins most members of large groups.
3. Sets that share a key and are not yet in one group are compared by
   signature trees, in blocks of bounded size, and what the trees leave is
   verified on the sets themselves.  That goes in rounds: each set first
   meets a few partners, the links found join groups, and pairs inside a
   group need no more work.  Later rounds allow more partners and look only
   at keys where pairs had to wait; the last one is that in which none had
   to, so every pair of sets is either decided or inside one group.

Defined results: a null text, or one without words, has an empty set and is
linked with nothing.  Rows with the same ``doc_id`` are one document each but
share a group.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.components import components
from accesslens.llm.shingles import shingle_sets
from accesslens.llm.signature_tree import (
    bitmap_rows, may_be_similar, signature, similar_pairs, still_similar, tree, tree_level,
)
from accesslens.llm.storage import hashed_slot, in_filter, passing_tables, slot_filter, sorted_groups, stored
from accesslens.llm.words import run_hashes, slices
from accesslens.sources.tables import read_table

PERCENT = 80
#: Sets in a block of a key's members; larger groups are compared block by block.
BLOCK = 512
#: The order of shingles puts up to so many of the most frequent ones last. It affects speed only.
FREQUENT = 200_000
#: Partners that a set meets in the first round, and the factor by which each later round allows more.
PARTNERS, MORE_PARTNERS = 4, 8
#: How many documents of a slice must share a shingle before it is counted as frequent.
LOCALLY_FREQUENT = 4


def _frequent_shingles(docs: DataFrame) -> np.ndarray:
    """The shingles that most documents hold, sorted."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = np.sort(np.concatenate(shingle_sets(batch.column("text"))))
            starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[:len(values)])
            n = np.diff(np.append(starts, len(values)))
            often = n >= LOCALLY_FREQUENT
            yield pa.RecordBatch.from_pydict({"shingle": values[starts[often]].view(np.int64), "n": n[often]})

    rows = (docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "shingle").limit(FREQUENT).select("shingle").toArrow())
    return np.sort(rows["shingle"].to_numpy().view(np.uint64))


def _keys(values: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The first shingles in the global order, of which linked sets share at least one."""
    n = len(values)
    if len(frequent) and n:
        at = np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)
        last = frequent[at] == values
        values = np.concatenate([values[~last], values[last]])
    return values[:n - (PERCENT * n + 99) // 100 + 1]


def _print(values: np.ndarray) -> int | None:
    """A fingerprint of a whole set; the empty set has none."""
    return int(run_hashes(values, np.zeros(1, np.int64), len(values)).view(np.int64)[0]) if len(values) else None


def _documents(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, its set's size, fingerprint and signature, and its keys."""
    frequent = _frequent_shingles(docs)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                "print": pa.array([_print(x) for x in sets], pa.int64()),
                "bitmap": pa.array([signature(x) for x in sets], pa.binary()),
                "keys": pa.array([_keys(x, frequent).view(np.int64) for x in sets], pa.list_(pa.int64()))})

    columns = "doc_id long, n_shingles long, print long, bitmap binary, keys array<long>"
    return stored(docs.mapInArrow(describe, columns), "shingle-keys")


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles of the documents in ``wanted`` (``doc_id``, ``print``)."""
    bitmap = slot_filter(wanted, hashed_slot("doc_id"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.filter(pa.array(in_filter(bitmap, batch.column("slot").to_numpy())))
            sets = shingle_sets(batch.column("text"))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "print": pa.array([_print(x) for x in sets], pa.int64()),
                "shingles": pa.array([x.tobytes() for x in sets], pa.binary())})

    rows = docs.filter("doc_id IS NOT NULL").withColumn("slot", hashed_slot("doc_id")).mapInArrow(
        describe, "doc_id long, print long, shingles binary")
    return stored(rows.join(wanted, ["doc_id", "print"]).dropDuplicates(["print"]), "shingle-sets")


def _possible(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Those ``pairs`` (``p``, ``q``) whose signatures allow the similarity."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                (x, a), (y, b) = bitmap_rows(batch.column("x")), bitmap_rows(batch.column("y"))
                m, n, at = batch.column("m").to_numpy(), batch.column("n").to_numpy(), np.arange(len(batch))
                keep = may_be_similar(tree_level(a, m), tree_level(b, n), at, at, PERCENT)
                yield batch.select(["p", "q"]).filter(pa.array(keep & still_similar(x, y, m, n, PERCENT)))

    side = lambda name, size, value: signatures.select(
        F.col("print").alias(name), F.col("size").alias(size), F.col("bitmap").alias(value))
    both = pairs.join(side("p", "m", "x"), "p").join(side("q", "n", "y"), "q")
    return stored(both.mapInArrow(compare, "p long, q long"), "shingle-pairs")


def _verified(pairs: DataFrame, docs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Links (``a``, ``b``), as documents, of those ``pairs`` of fingerprints that are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= PERCENT * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with passing_tables(docs.sparkSession):
        wanted = pairs.select(F.explode(F.array("p", "q")).alias("print")).distinct()
        sets = _sets(docs, stored(signatures.select("print", "doc_id").join(wanted, "print"), "shingle-wanted"))
        side = lambda name, doc, value: sets.select(F.col("print").alias(name), F.col("doc_id").alias(doc), F.col("shingles").alias(value))
        both = pairs.join(side("p", "a", "x"), "p").join(side("q", "b", "y"), "q").select("a", "b", "x", "y")
        return stored(both.mapInArrow(compare, "a long, b long"), "shingle-links", result=True)


def _members_apart(keys: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of keys that span several groups; of keys with the same members only one."""
    keys = stored(keys.select("key", "print").join(groups, "print"), "shingle-groups")
    spans = (keys.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n"),
                                     F.sum(F.xxhash64("print").cast("decimal(38,0)")).alias("members"))
             .filter("low != high").groupBy("n", "members").agg(F.min("key").alias("key")))
    return stored(keys.join(stored(spans.select("key", "n"), "shingle-keys-apart"), "key"), "shingle-members-apart")


def _first_partners(p: np.ndarray, q: np.ndarray, partners: int) -> np.ndarray:
    """Which pairs are among the ``partners`` with the smallest ``q`` of their ``p``."""
    order = np.lexsort((q, p))
    starts = np.searchsorted(p[order], p[order])
    keep = np.zeros(len(p), bool)
    keep[order] = np.arange(len(p)) - starts < partners
    return keep


def _tree_pairs(members: DataFrame, signatures: DataFrame, partners: int) -> DataFrame:
    """Pairs of fingerprints in different groups that signature trees cannot rule out.

    In each block a set keeps its first ``partners``; where others have to wait, ``waiting`` is the key.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("long")
    block = F.pmod(F.xxhash64("print"), F.col("blocks"))
    rows = (members.withColumn("blocks", blocks).withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block", "print", "group"))
    order = ["key", "low", "high"]

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in sorted_groups(batches, order):
            if len(rows) < 2:
                continue
            prints, block = rows["print"].to_numpy(), rows["block"].to_numpy()
            sizes, groups = rows["size"].to_numpy(), rows["group"].to_numpy()
            full, bitmaps = bitmap_rows(rows["bitmap"])
            trees = []
            for own in np.unique(block):
                at = np.flatnonzero(block == own)
                at = at[np.argsort(sizes[at], kind="stable")]
                trees.append((at, tree(bitmaps[at], sizes[at], groups[at])))
            if rows["low"][0].as_py() != rows["high"][0].as_py() and len(trees) < 2:
                continue
            (a, first), (b, second) = trees[0], trees[-1]
            i, j = similar_pairs(first, second, PERCENT)
            if a is b:
                i, j = i[i < j], j[i < j]
            i, j = a[i], b[j]
            keep = still_similar([full[x] for x in i], [full[x] for x in j], sizes[i], sizes[j], PERCENT)
            i, j = prints[i[keep]], prints[j[keep]]
            p, q = np.maximum(i, j), np.minimum(i, j)
            if len(p):
                now = _first_partners(p, q, partners)
                key = None if now.all() else rows["key"][0].as_py()
                yield pa.RecordBatch.from_pydict({"p": p[now], "q": q[now], "waiting": pa.array([key] * int(now.sum()), pa.int64())})

    rows = rows.join(signatures.select("print", "size", "bitmap"), "print")
    pairs = rows.repartition(*order).sortWithinPartitions(*order).mapInArrow(
        traverse, "p long, q long, waiting long")
    return stored(pairs, "shingle-pairs")


def _grouped(signatures: DataFrame, links: DataFrame) -> DataFrame:
    """Each fingerprint's ``group`` by the ``links`` so far."""
    return signatures.select("print", "doc_id").join(components(links), F.col("doc_id") == F.col("node"), "left").select(
        "print", F.coalesce("component", "doc_id").alias("group"))


def _all_links(links: DataFrame, keys: DataFrame, docs: DataFrame, signatures: DataFrame) -> DataFrame:
    """``links`` and as many more as join all sets that are linked by any path."""
    members, partners = keys, PARTNERS
    while True:
        members = _members_apart(members, _grouped(signatures, links))
        pairs = _tree_pairs(members, signatures, partners)
        links = links.unionByName(_verified(stored(pairs.select("p", "q").distinct(), "shingle-pairs"), docs, signatures))
        waiting = stored(pairs.filter("waiting IS NOT NULL").select(F.col("waiting").alias("key")).distinct(), "shingle-keys-waiting")
        if waiting.isEmpty():
            return links
        members = members.join(waiting, "key")
        partners *= MORE_PARTNERS


def _candidates(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Each document's size and fingerprint; each fingerprint's first document; shared keys; signatures of sets with such keys."""
    with passing_tables(docs.sparkSession):
        described = _documents(docs)
        first = described.filter("print IS NOT NULL").groupBy("print").agg(
            F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("bitmap").alias("bitmap"))
        keys = described.select("print", F.explode("keys").alias("key"))
        shared = stored(keys.groupBy("key").agg(F.min("print").alias("leader"), F.max("print").alias("high"))
                        .filter("leader != high").select("key", "leader"), "shingle-keys-shared")
        keys = stored(keys.join(shared, "key").distinct(), "shingle-candidates", result=True)
        signatures = stored(first.join(keys.select("print").distinct(), "print"), "shingle-signatures", result=True)
        described = stored(described.select("doc_id", "n_shingles", "print"), "shingle-counts", result=True)
    first = described.filter("print IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("doc_id"))
    return described, first, keys, signatures


def similar_documents(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``) for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable by links.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with passing_tables(docs.sparkSession):
        described, first, keys, signatures = _candidates(docs)
        # Most members of a large group are similar to its leader.
        leaders = (keys.filter("print != leader").groupBy("print", "leader").agg(F.count("*").alias("n"))
                   .groupBy("print").agg(F.max_by("leader", F.struct("n", "leader")).alias("q")).withColumnRenamed("print", "p"))
        links = _verified(_possible(stored(leaders, "shingle-leaders"), signatures), docs, signatures)
        found = components(_all_links(links, keys, docs, signatures))
        groups = stored(first.join(found, F.col("doc_id") == F.col("node"), "left").select(
            "print", F.coalesce("component", "doc_id").alias("component_id")), "shingle-components")
        return stored(described.join(groups, "print", "left").select(
            "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")), "similar-documents", result=True)


def _without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` is not among ``keys``, both of LONGs.

    The keys travel as a bit each, in words of 64 neighbours, so that the rows with their texts stay where they are.
    """
    words = keys.distinct().groupBy(F.shiftright("key", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(key & 63 AS INT))")).alias("bits"))
    marked = rows.join(F.broadcast(words), F.shiftright(rows["key"], 6) == words["word"], "left")
    return marked.filter("bits IS NULL OR shiftrightunsigned(bits, CAST(key & 63 AS INT)) & 1 = 0").select(*rows.columns)


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with the smallest ``doc_id``, null last.

    Rows are told apart by a key of their own, as several can share a ``doc_id`` or have none.
    """
    rows = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")), "shingle-rows")
    linked = stored(similar_documents(rows.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")))
                    .filter("doc_id != component_id").select(F.col("doc_id").alias("key"), "component_id"), "shingle-linked-rows")
    members = linked.unionByName(linked.select(F.col("component_id").alias("key"), "component_id").distinct())
    named = members.join(rows.select("key", F.col("row.doc_id").alias("doc_id")), "key")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")).alias("first"))
    others = members.select("key").join(first.select(F.col("first.key").alias("key")), "key", "left_anti")
    return _without(rows, others).select(*[F.col("row")[c].alias(c) for c in docs.columns])


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicates in the ``documents`` table."""
    return similar_documents(read_table(spark, base, "documents"))
