"""Group documents whose word n-gram sets have a high Jaccard similarity.

The join is exact for the hashed n-grams.  It never lists all pairs of a group
of copies:

1. **Global order.** N-grams are ordered by how rare their words are in the
   whole corpus.  The counts behind the order live in a table of fixed size.
2. **Classes.** Documents with equal sets form one class; only classes go on.
3. **Prefixes.** Two sets with Jaccard similarity >= t share at least k n-grams
   among the ``n - ceil(t * n) + k`` rarest of each.  A set whose prefix has
   fewer n-grams in common with all others together is linked to none and
   drops out, which also frees documents that merely quote the same passage.
   Linked sets also have similar sizes, so all this happens inside overlapping
   size bands.  Every n-gram that is in the prefix of two or more of a band's
   remaining classes sends them to the *hub* with the smallest id among them,
   so any linked pair meets at some hub.
4. **Trie join.** At a hub the ordered sets are stored in a trie.  Each set
   walks it once, shares the overlap counted on common branches, and leaves
   branches whose remaining length cannot reach the threshold.  Sets that are
   already connected are not compared again.
5. **Two passes.** A set may have several hubs.  The first pass sends it to the
   smallest one only, which connects most groups of copies.  The second pass
   visits the hubs whose members are not all connected yet and compares those
   outside the hub's largest group with all others, so no link between
   different groups is lost.  Large hubs are cut into chunks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

from .components import connected_components
from .scan import SPACE_SEPARATED, TextSlice, mix, run_hashes, text_slices
from .staging import staged

NGRAM = 5
MIN_SIMILARITY_PERCENT = 80
#: N-grams that one trie holds at most, unless a single set is larger.
CHUNK_NGRAMS = 400_000

_WORD_BUCKETS = 16
_FILTER_BITS = 25


def _word_rarity(docs: DataFrame, text: str) -> np.ndarray:
    """For each bucket of word hashes, the binary logarithm of its share of all words, as a rank from 0 (rare) to 63."""

    def count(batches):
        total = np.zeros(1 << _WORD_BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                total += np.bincount(part.words(SPACE_SEPARATED).hashes >> np.uint64(64 - _WORD_BUCKETS), minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    rows = (docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    share = np.zeros(1 << _WORD_BUCKETS)
    share[rows["bucket"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=float) / max(rows["n"].sum(), 1)
    return np.clip(3 * (np.log2(np.maximum(share, 2.0**-21)) + 21), 0, 63).astype(np.uint64)


def ngram_sets(part: TextSlice, ngram: int, rarity: np.ndarray) -> Iterator[np.ndarray]:
    """The set of each text as sorted distinct 64-bit n-grams, rarest first.

    The high byte of an n-gram is the mean rarity rank of its words, so plain
    integer order is the global order.  A text of fewer words is one n-gram.
    """
    words = part.words(SPACE_SEPARATED)
    rank = rarity[words.hashes >> np.uint64(64 - _WORD_BUCKETS)]
    grams, total = run_hashes(words.hashes, ngram), np.zeros(len(rank), dtype=np.uint64)
    for k in range(min(ngram, len(rank))):
        total[: len(rank) - k] += rank[k:]
    grams = (grams >> np.uint64(8)) | (total * np.uint64(4) // np.uint64(ngram) << np.uint64(56))
    for start, end in zip(words.offsets[:-1], words.offsets[1:], strict=True):
        if end - start >= ngram:
            yield np.unique(grams[start:end - ngram + 1])
        elif end > start:
            yield run_hashes(words.hashes[start:end], int(end - start))[:1] >> np.uint64(8)
        else:
            yield np.zeros(0, dtype=np.uint64)


def _shared_in_prefix(n: int, percent: int) -> int:
    """How many n-grams the prefixes of a set of size ``n`` and of a linked set of at least that size share."""
    return (n + (-percent * n // 100)) // 4 + 1


def set_id(grams: np.ndarray) -> int:
    """A 64-bit id of a set."""
    return int((mix(grams).sum(dtype=np.uint64) ^ np.uint64(len(grams))).astype(np.int64))


def join_sets(sets: list[np.ndarray], labels: list[int], percent: int) -> list[tuple[int, int]]:
    """Links that connect every group of similar sets, as positions in ``sets``.

    Sets with equal labels count as connected from the start.  Of the links
    among sets that others connect already, only enough to connect them are
    returned.
    """
    parent: dict[int, int] = {x: x for x in labels}

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    left = len(parent)
    if left < 2:
        return []
    # N-grams that most sets share come first, so similar sets share long branches.
    _, dense, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    position = np.empty(len(count), dtype=np.int64)
    position[np.argsort(-count, kind="stable")] = np.arange(len(count))
    cuts = np.cumsum([0, *map(len, sets)])
    paths = [np.sort(position[dense[a:b]]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">i8").tobytes())
    size = [len(paths[i]) for i in order]

    # The trie: set k adds the nodes below depth[k]; they hang below a node of the earlier set above[k].
    depth, above, nodes, first = [0], [-1], [paths[order[0]]], [0]
    open_sets = [0]
    for k in range(1, len(order)):
        a, b = paths[order[k - 1]], paths[order[k]]
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        shared = int(differ[0]) if len(differ) else n
        while open_sets[-1] and depth[open_sets[-1]] >= shared:
            open_sets.pop()
        depth.append(shared)
        above.append(open_sets[-1])
        open_sets.append(k)
        first.append(first[-1] + len(nodes[-1]))
        nodes.append(b[shared:])
    tokens = np.concatenate(nodes)
    # Per branch: where the next branch outside it begins, and the shortest and longest set on it.
    after, shortest, longest = [len(order)] * len(order), size[:], size[:]
    stack: list[int] = []
    for k in range(len(order)):
        while stack and depth[k] <= depth[stack[-1]]:
            after[stack.pop()] = k
        stack.append(k)
    for k in range(len(order) - 1, 0, -1):
        j = above[k]
        if k < after[j]:
            shortest[j], longest[j] = min(shortest[j], shortest[k]), max(longest[j], longest[k])

    links = []
    marked = np.zeros(len(count), dtype=np.uint8)
    shared_nodes = np.zeros(len(tokens) + 1, dtype=np.int32)
    for p, i in enumerate(order):
        marked[paths[i]] = 1
        np.cumsum(marked[tokens], dtype=np.int32, out=shared_nodes[1:])
        marked[paths[i]] = 0
        own, base, k = size[p], [0] * len(order), 0
        root = find(labels[i])
        while k < len(order):
            j = above[k]
            common = base[j] + int(shared_nodes[first[j] + depth[k] - depth[j]] - shared_nodes[first[j]]) if j >= 0 else 0
            base[k] = common
            best = common + min(longest[k] - depth[k], own - common)
            if best * (100 + percent) < percent * (own + shortest[k]):
                k = after[k]
                continue
            if k > p and find(labels[order[k]]) != root:
                total = common + int(shared_nodes[first[k] + size[k] - depth[k]] - shared_nodes[first[k]])
                if total * (100 + percent) >= percent * (own + size[k]):
                    links.append((i, order[k]))
                    parent[find(labels[order[k]])] = root
                    left -= 1
                    if left == 1:
                        return links
            k += 1
    return links


def _texts_of(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of (nearly) only those documents that ``groups`` names, found without a shuffle of all texts.

    The documents fill a bit table of fixed size, which is small enough to
    broadcast.  Others that share a bit with them drop out in the join that follows.
    """
    def slot():
        return F.shiftrightunsigned(F.xxhash64("doc"), 64 - _FILTER_BITS)

    def bit():
        return F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(doc), {64 - _FILTER_BITS}) & 63 as int))")

    wanted = staged(groups.groupBy(F.shiftright(slot(), 6).alias("_word")).agg(F.bit_or(bit()).alias("_bits")))
    return (texts.withColumn("_word", F.shiftright(slot(), 6)).join(F.broadcast(wanted), "_word")
            .where(F.col("_bits").bitwiseAND(bit()) != 0).drop("_word", "_bits"))


def _links_in_groups(groups: DataFrame, texts: DataFrame, ngram: int, percent: int, rarity) -> DataFrame:
    """Links ``(a, b)`` found inside ``groups(part, doc, set_id, label)``; texts are looked up by document."""

    def close(rows: list[tuple[np.ndarray, int, int]]) -> list[tuple[int, int]]:
        ids = [r[1] for r in rows]
        return [(ids[a], ids[b]) for a, b in join_sets([r[0] for r in rows], [r[2] for r in rows], percent)]

    def run(batches):
        current, rows, seen = None, [], set()
        for batch in batches:
            keys, ids, labels = (batch.column(i).to_pylist() for i in range(3))
            links = []
            for row, part in text_slices(batch.column(3)):
                for k, grams in enumerate(ngram_sets(part, ngram, rarity.value), row):
                    if keys[k] != current:
                        links += close(rows)
                        current, rows, seen = keys[k], [], set()
                    if ids[k] not in seen and set_id(grams) == ids[k]:
                        seen.add(ids[k])
                        rows.append((grams, ids[k], labels[k]))
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in links], schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in close(rows)], schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    members = groups.join(_texts_of(groups, texts), "doc").select("part", "set_id", "label", "text")
    return members.repartition("part").sortWithinPartitions("part").mapInArrow(run, "a long, b long")


def _similar_sets(profiles: DataFrame, classes: DataFrame, texts: DataFrame, ngram: int, percent: int, rarity,
                  chunk_ngrams: int) -> DataFrame:
    """Components ``(node, component)`` of set ids that links connect."""
    keys = profiles.select("set_id", F.col("n_shingles").alias("n"), F.explode("prefix").alias("gram"))
    common = keys.groupBy("gram").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low <> high").select("gram")
    # Sizes of linked sets differ by one band at most, so each set is in its own band and in the next.
    width = max(np.log(100 / percent), 0.01) * 1.0001
    band = F.floor(F.log("n") / width)
    banded = staged(keys.join(common, "gram").distinct()).withColumn("band", F.explode(F.array(band, band + 1)))

    def hubs_of(rows: DataFrame) -> DataFrame:
        return (rows.groupBy("gram", "band").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last"))
                .where("hub <> last").drop("last"))

    shared = staged(banded.join(hubs_of(banded), ["gram", "band"]).drop("hub"))
    # A linked set may be smaller, and then shares fewer.
    smaller = F.ceil(F.col("n") * percent / 100)
    needed = F.floor((smaller - F.ceil(smaller * percent / 100)) / 4) + 1
    alive = shared.groupBy("set_id", "band", "n").agg(F.count("*").alias("grams")).where(F.col("grams") >= needed)
    shared = shared.join(alive.select("set_id", "band"), ["set_id", "band"]).select("gram", "band", "set_id")
    met = shared.join(hubs_of(shared), ["gram", "band"]).select("hub", "set_id").distinct()
    met = staged(met.join(classes, "set_id").select("hub", "set_id", "doc", "n_shingles"))

    # First pass: every set at its smallest hub, whose own set goes to all chunks.
    nearest = met.groupBy("set_id", "doc", "n_shingles").agg(F.min("hub").alias("hub"))
    sizes = nearest.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / chunk_ngrams).alias("chunks"), F.count("*").alias("sets"))
    placed = staged(nearest.join(sizes, "hub").withColumn("chunk", F.pmod(F.xxhash64("set_id"), F.col("chunks"))))
    chunk = F.explode(F.when(F.col("hub") == F.col("set_id"), F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
                      .otherwise(F.array("chunk")))
    groups = placed.where("sets > 1").withColumn("chunk", chunk).select(
        F.xxhash64("hub", "chunk").alias("part"), "doc", "set_id", F.col("set_id").alias("label"))
    links = staged(_links_in_groups(groups, texts, ngram, percent, rarity))
    found = connected_components(links)

    # Second pass: hubs with members outside their largest component, unless the first pass compared all of them.
    homes = placed.select("set_id", F.xxhash64("hub", "chunk").alias("home"))
    labelled = staged(met.join(homes, "set_id").join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
                      .withColumn("label", F.coalesce("component", "set_id")).drop("component"))
    per_label = labelled.groupBy("hub", "label").agg(F.sum("n_shingles").alias("n"), F.min("home").alias("low"), F.max("home").alias("high"))
    open_hubs = (per_label.groupBy("hub").agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("labels"),
                                              F.min("low").alias("low"), F.max("high").alias("high"))
                 .where("labels > 1 and low <> high").select("hub", F.col("main.label").alias("main"), F.ceil(F.col("n") / chunk_ngrams).alias("chunks"),
                                             F.ceil((F.col("n") - F.col("main.n")) / chunk_ngrams).alias("blocks")))
    rest = labelled.join(open_hubs, "hub")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    everyone = rest.withColumn("chunk", F.pmod(F.xxhash64("set_id"), F.col("chunks"))).withColumn("block", every("blocks"))
    outside = rest.where("label <> main").withColumn("block", F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("blocks"))).withColumn(
        "chunk", every("chunks"))
    columns = [F.xxhash64("hub", "chunk", "block").alias("part"), "doc", "set_id", "label"]
    groups = everyone.select(*columns).unionByName(outside.select(*columns)).distinct()
    return connected_components(links.unionByName(_links_in_groups(groups, texts, ngram, percent, rarity)))


def similar_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", ngram: int = NGRAM,
                   percent: int = MIN_SIMILARITY_PERCENT, chunk_ngrams: int = CHUNK_NGRAMS) -> DataFrame:
    """One row ``(doc_id, n_shingles, component_id)`` per document.

    Texts are lower-cased (A-Z) and cut at ASCII white space.  ``n_shingles``
    is the number of distinct n-grams; a text of fewer words is one n-gram.
    ``component_id`` is the smallest id that links reach.  Null, empty and
    blank texts have no n-grams and stand alone.  Rows without an id stand
    alone with a null component.  Repeated ids keep a row each.
    """
    texts = docs.select(F.col(f"`{doc_id}`").alias("doc"), F.col(f"`{text}`").cast("string").alias("text"))
    rarity = docs.sparkSession.sparkContext.broadcast(_word_rarity(docs, text))
    id_type = texts.schema["doc"].dataType.simpleString()

    def profile(batches):
        for batch in batches:
            for row, part in text_slices(batch.column(1)):
                ids, sizes, prefixes = [], [], []
                for grams in ngram_sets(part, ngram, rarity.value):
                    n = len(grams)
                    ids.append(set_id(grams) if n else None)
                    sizes.append(n)
                    prefixes.append(grams[: n + (-percent * n // 100) + _shared_in_prefix(n, percent)].view(np.int64) if n else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(part)), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array(prefixes, pa.list_(pa.int64()))],
                    names=["doc", "set_id", "n_shingles", "prefix"])

    profiles = staged(texts.mapInArrow(profile, f"doc {id_type}, set_id long, n_shingles long, prefix array<long>"))
    usable = profiles.where("doc is not null and set_id is not null")
    classes = usable.groupBy("set_id").agg(F.min("doc").alias("doc"), F.max("n_shingles").alias("n_shingles"))
    found = _similar_sets(usable, classes, texts, ngram, percent, rarity, chunk_ngrams)
    rooted = staged(classes.select("set_id", "doc").join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
                    .select("set_id", "doc", F.coalesce("component", "set_id").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("doc").alias("component_id"))
    named = rooted.join(smallest, "root").select("set_id", "component_id")
    return profiles.join(named, "set_id", "left").select(
        F.col("doc").alias(doc_id), "n_shingles",
        F.when(F.col("doc").isNotNull(), F.coalesce("component_id", "doc")).alias("component_id"))


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles, directly or through others."""
    return similar_groups(read_table(spark, data_dir, "documents"), ngram=3, percent=90)
