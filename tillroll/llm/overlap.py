"""Groups of documents whose sets of word shingles overlap strongly.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is at least 75 %. The join is exact and never pairs all documents:

1. One pass profiles each document's set and counts shingles in a table of fixed
   size. Its estimates order all shingles, rare ones first.
2. Each document sends a prefix of its ordered set. If two sets of n shingles
   reach the similarity, their prefixes of ``n - ceil(0.75 n) + k`` shingles share
   at least ``k`` of them, for any ``k``. A document whose prefix would meet many
   others takes a larger ``k``: a longer prefix, and more matches before a pair
   is looked at. A pair follows the smaller ``k`` of its two documents, and as the
   sizes of both are known by then, only its first ``n - overlap + k`` shingles count.
3. Pairs are verified on the whole sets, if small sketches of these don't rule the
   similarity out. They are sought first against a few members of each list
   of documents under one shingle. Documents linked that way need no more pairs
   among themselves, so a group of many near copies costs links in proportion
   to its size. All other pairs, between different components, come last.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.blocks import (BYTE_CODES, TEXT_BYTES, Hasher, blocks, flat, mix,
                                 read_table, signed, spread, whole_groups)
from tillroll.llm.components import components
from tillroll.llm.repeats import first_of_each
from tillroll.session import materialize

WORDS = 5
PERCENT = 75
COUNTERS = 1 << 20
SLICES = 64
#: Bits of the filter that keeps texts out of a comparison they have no part in.
FILTER_BITS = 1 << 26
#: Expected partners from which a document asks for one more shared shingle.
COSTS = (32, 256, 2048)
PIVOT_ROUNDS = 2
PAIRS_AT_ONCE = 1 << 16

LOWER = np.arange(256)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


def needed(sizes: np.ndarray) -> np.ndarray:
    """The least overlap of a set of each size with any similar set."""
    return -(-PERCENT * sizes // 100)


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, with A-Z lowered, and where each document's words start."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    word = ~SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    inner = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(data))]
    first[inner] = word[inner]
    last[inner - 1] = word[inner - 1]
    starts = np.flatnonzero(first)
    return (Hasher(data, BYTE_CODES[LOWER]).spans(starts, np.flatnonzero(last) + 1),
            np.searchsorted(starts, ends))


def shingle_sets(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in ascending order, and where each set starts."""
    words, ends = word_hashes(*flat(block.column("text")))
    n = np.diff(ends)
    sums = np.zeros(max(len(words) - WORDS + 1, 0), np.uint64)
    for k in range(WORDS):
        sums += words[k:k + len(sums)] * np.uint64(2 * k * k + 3 * k + 1)
    counts = np.where(n >= WORDS, n - WORDS + 1, np.minimum(n, 1))
    grams = np.empty(counts.sum(), np.uint64)
    edges = np.append(0, np.cumsum(counts))
    long = n >= WORDS
    grams[spread(edges[:-1][long], counts[long])] = mix(sums[spread(ends[:-1][long], counts[long])])
    for row in np.flatnonzero((n > 0) & ~long):
        whole = np.uint64(n[row])
        for word in words[ends[row]:ends[row + 1]]:
            whole = mix(np.array([whole ^ word]))[0]
        grams[edges[row]] = whole
    for start, end in zip(edges[:-1], edges[1:]):
        grams[start:end].sort()
    new = np.ones(len(grams), bool)
    new[1:] = grams[1:] != grams[:-1]
    new[edges[:-1][counts > 0]] = True
    return grams[new], np.append(0, np.cumsum(new))[edges]


def set_digests(grams: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit digests of each set."""
    sums = [np.append(np.uint64(0), np.cumsum(mix(grams ^ np.uint64(seed)))) for seed in (0x5DEECE66D, 0xD1342543DE82EF95)]
    return tuple(s[edges[1:]] - s[edges[:-1]] for s in sums)


def profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document with its set's size, digests and sketch; at the end the shingle counts of the partition."""
    table = np.zeros(COUNTERS, np.uint32)
    for block in blocks(batches, size=TEXT_BYTES):
        grams, edges = shingle_sets(block)
        table += np.bincount((grams % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
        one, two = set_digests(grams, edges)
        n = block.num_rows
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(np.diff(edges)), signed(one), signed(two), sketches(grams, edges),
             pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
            ["doc_id", "n_shingles", "one", "two", "sketch", "part", "counts"])
    if table.any():
        none = pa.nulls(SLICES, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, none, pa.nulls(SLICES, pa.binary()), pa.array(np.arange(SLICES, dtype=np.int32)),
             pa.array([zlib.compress(x.astype(np.uint64).tobytes(), 1) for x in np.split(table, SLICES)], pa.binary())],
            ["doc_id", "n_shingles", "one", "two", "sketch", "part", "counts"])


def add_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the counts of each part of the table."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
            sums[part] = sums.get(part, 0) + np.frombuffer(zlib.decompress(counts), np.uint64)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
                                     ["part", "counts"])


def prefixes(table):
    """The prefix of each document's set; equal sets of a block send one.

    ``kind`` holds the set's size and how many matches the document asks for,
    ``place`` where in the prefix the shingle stands.
    """
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = table.value
        usual = counts.mean()
        for block in blocks(batches, size=TEXT_BYTES):
            grams, edges = shingle_sets(block)
            ids = block.column("doc_id").to_numpy(zero_copy_only=False)
            digest = set_digests(grams, edges)[0]
            n = np.diff(edges)
            order = np.argsort(ids, kind="stable")
            rows = order[first_of_each(digest[order], n[order]) & (n[order] > 0)]
            # A shingle's name begins with its estimated count, so names sort from rare to common.
            common = (np.log2(counts[(grams % np.uint64(COUNTERS)).astype(np.int64)] + 1) * 1024).astype(np.uint64)
            names = (common << np.uint64(48)) | (grams >> np.uint64(16))
            for start, end in zip(edges[:-1], edges[1:]):
                names[start:end].sort()
            base = n - needed(n) + 1
            partners = np.maximum(np.exp2((names >> np.uint64(48)).astype(np.float64) / 1024) - 1 - usual, 0)
            total = np.append(0, np.cumsum(partners))
            cost = total[edges[:-1] + base * (n > 0)] - total[edges[:-1]]
            asks = np.minimum(1 + np.searchsorted(COSTS, cost), np.maximum(needed(n), 1))
            size = (base + asks - 1)[rows]
            each = np.repeat(rows, size)
            places = spread(edges[rows], size)
            yield pa.RecordBatch.from_arrays(
                [signed(names[places]), signed(digest[each]), pa.array(ids[each]),
                 pa.array(n[each] * 8 + asks[each]), pa.array((places - edges[each]).astype(np.int32))],
                ["name", "same", "doc_id", "kind", "place"])
    return send


def shared_names(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lists of two documents or more under one name. Of equal sets the first document stands for all.

    ``asks`` is the fewest matches that any document of the list asks for.
    """
    for table in whole_groups(batches, "name"):
        name, same, doc, kind, place = (table.column(c).to_numpy() for c in table.column_names)
        first = np.append(True, (name[1:] != name[:-1]) | (same[1:] != same[:-1]) | (kind[1:] // 8 != kind[:-1] // 8))
        name, doc, kind, place = (x[first] for x in (name, doc, kind, place))
        edge = np.append(True, name[1:] != name[:-1])
        alone = edge & np.append(edge[1:], True)
        asks = np.minimum.reduceat(kind % 8, np.flatnonzero(edge))[np.cumsum(edge) - 1]
        yield pa.RecordBatch.from_arrays([pa.array(x[~alone]) for x in (name, doc, kind, place, asks)],
                                         ["name", "doc_id", "kind", "place", "asks"])


def candidates(salt: int | None):
    """Pairs of a list in different components: with one chosen member, or (no salt) all of them."""
    def pair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "name"):
            name, doc, kind, place, label = (
                table.column(c).to_numpy() for c in ("name", "doc_id", "kind", "place", "component"))
            size = kind // 8
            if salt is None:
                order = np.lexsort((doc, size, name))
            elif salt == 0:
                order = np.lexsort((mix(doc), name))
            else:
                # Each list tries another member of its largest component.
                order = np.lexsort((label, name))
                edge = np.append(True, (name[order][1:] != name[order][:-1]) | (label[order][1:] != label[order][:-1]))
                count = np.empty(len(order), np.int64)
                count[order] = np.diff(np.append(np.flatnonzero(edge), len(order)))[np.cumsum(edge) - 1]
                order = np.lexsort((mix(doc ^ name ^ salt), -label, -count, name))
            name, doc, kind, place, label, size = (x[order] for x in (name, doc, kind, place, label, size))
            asks = kind % 8
            edges = np.flatnonzero(np.append(True, name[1:] != name[:-1]))
            last = np.repeat(np.append(edges[1:], len(name)), np.diff(np.append(edges, len(name))))
            if salt is not None:
                steps = iter([(np.repeat(edges, np.diff(np.append(edges, len(name)))), np.arange(len(name)))])
            else:
                steps = neighbours(size, last)
            held: list[tuple[np.ndarray, ...]] = []
            for a, b in steps:
                good = (label[a] != label[b]) & (100 * np.minimum(size[a], size[b]) >= PERCENT * np.maximum(size[a], size[b]))
                a, b = a[good], b[good]
                least = np.minimum(asks[a], asks[b])
                if salt is not None:
                    least[:] = 1
                else:
                    # The first shingles that a similar pair shares can't stand further back than this.
                    spare = least - -(-PERCENT * (size[a] + size[b]) // (100 + PERCENT))
                    early = (place[a] < size[a] + spare) & (place[b] < size[b] + spare)
                    a, b, least = a[early], b[early], least[early]
                held.append((np.minimum(doc[a], doc[b]), np.maximum(doc[a], doc[b]), least))
                if sum(len(x[0]) for x in held) > PAIRS_AT_ONCE:
                    yield pairs_of(held)
                    held = []
            if held:
                yield pairs_of(held)
    return pair


def neighbours(size: np.ndarray, last: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places 1, 2, 3 ... apart in lists sorted by size, as long as their sizes allow a link."""
    a, apart = np.arange(len(size)), 1
    while len(a := a[a + apart < last[a]]) and len(a := a[PERCENT * size[a + apart] <= 100 * size[a]]):
        yield a, a + apart
        apart += 1


def pairs_of(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*held)], ["a", "b", "asks"])


def id_bit() -> Column:
    """The bit of the filter that stands for a document."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))


def id_filter(ids: DataFrame) -> np.ndarray:
    """A filter of fixed size with the bits of all these documents set."""
    words = (ids.select(id_bit().alias("bit")).groupBy(F.expr("bit div 64").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toArrow())
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return table


def whole_sets(chosen):
    """The sets of the documents in the filter, and of the few others that share a bit with them."""
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch.column("bit").to_numpy()
            batch = batch.filter(pa.array((chosen.value[bit // 64] >> (bit % 64)) & 1 == 1))
            for block in blocks([batch], size=TEXT_BYTES):
                grams, edges = shingle_sets(block)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array([grams[s:e].tobytes() for s, e in zip(edges[:-1], edges[1:])], pa.binary())],
                    ["doc_id", "value"])
    return send


def sketches(grams: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The size of each set, and a bit for each remainder of its shingles, with two to four bits for each shingle."""
    values = []
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        bits = np.zeros(max(64, 2 << (end - start).bit_length()), bool)
        bits[(grams[start:end] & np.uint64(len(bits) - 1)).astype(np.int64)] = True
        values.append((end - start).to_bytes(8, "little") + np.packbits(bits).tobytes())
    return pa.array(values, pa.binary())


def reaches(shared: int, total: int) -> bool:
    """Whether two sets of ``total`` shingles together are similar if they share so many."""
    return 100 * shared >= PERCENT * (total - shared)


def may_be_similar(x: bytes, y: bytes) -> bool:
    """False only for sets that can't be similar: each bit that one sketch has alone is a shingle that they don't share."""
    sizes = [int.from_bytes(v[:8], "little") for v in (x, y)]
    bits = [np.frombuffer(v, np.uint8, offset=8) for v in (x, y)]
    for k in (0, 1):
        while len(bits[k]) > len(bits[1 - k]):
            bits[k] = bits[k][:len(bits[k]) // 2] | bits[k][len(bits[k]) // 2:]
    alone = [int(np.bitwise_count(bits[k] & ~bits[1 - k]).sum()) for k in (0, 1)]
    return reaches(min(sizes[0] - alone[0], sizes[1] - alone[1]), sum(sizes))


def are_similar(x: bytes, y: bytes) -> bool:
    both = np.concatenate([np.frombuffer(v, np.uint64) for v in (x, y)])
    both.sort(kind="stable")
    return reaches(np.count_nonzero(both[1:] == both[:-1]), len(both))


def passing(pairs: DataFrame, values: DataFrame, test: Callable[[bytes, bytes], bool]) -> DataFrame:
    """The pairs whose documents' values pass the test."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The two documents of a pair come one after the other.
        first = None
        for batch in batches:
            good = []
            for a, b, value in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), batch.column("value")):
                if first is None:
                    first = value.as_py()
                    continue
                if test(first, value.as_py()):
                    good.append((a, b))
                first = None
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in good], pa.int64()) for k in (0, 1)], ["a", "b"])

    return (pairs.select("a", "b", F.explode(F.array("a", "b")).alias("doc_id")).join(values, "doc_id").select("a", "b", "value")
            .repartition("a", "b").sortWithinPartitions("a", "b").mapInArrow(compare, "a long, b long"))


def similar_groups(documents: DataFrame) -> DataFrame:
    """Each document's shingle count and the component of the links it belongs to.

    ``documents`` needs a unique ``doc_id`` and ``text``; other columns are ignored.
    Words are runs of characters other than space, tab, line feed, vertical tab,
    form feed and carriage return; A-Z count as a-z. A text of one to four words
    has one shingle, the whole sequence. Null texts and texts without words have
    none and link with nothing: ``component_id`` is then the document's own id.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text")
    profiles = materialize(texts.mapInArrow(
        profile, "doc_id long, n_shingles long, one long, two long, sketch binary, part int, counts binary"), "overlap")
    counts = np.zeros((SLICES, COUNTERS // SLICES), np.uint64)
    for row in (profiles.where("part is not null").select("part", "counts").repartition("part")
                .mapInArrow(add_counts, "part int, counts binary").toLocalIterator()):
        counts[row.part] = np.frombuffer(row.counts, np.uint64)
    table = spark.sparkContext.broadcast(counts.ravel())
    shared = materialize(
        texts.mapInArrow(prefixes(table), "name long, same long, doc_id long, kind long, place int")
        .repartition("name").sortWithinPartitions("name", "same", "kind", "doc_id")
        .mapInArrow(shared_names, "name long, doc_id long, kind long, place int, asks long"), "overlap")
    documents_ = profiles.where("part is null")
    sketched = documents_.select("doc_id", F.col("sketch").alias("value"))

    links = spark.createDataFrame([], "a long, b long")
    for salt in [*range(PIVOT_ROUNDS), None]:
        # Before the first round every document is a component of its own.
        links = links if salt == 0 else components(links).select(F.col("id").alias("a"), F.col("component").alias("b"))
        found = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        lists = (shared.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                 .withColumn("component", F.coalesce("component", "doc_id")))
        pairs = materialize(lists.repartition("name").sortWithinPartitions("name")
                            .mapInArrow(candidates(salt), "a long, b long, asks long")
                            .groupBy("a", "b").agg(F.count("*").alias("n"), F.min("asks").alias("asks"))
                            .where("n >= asks").select("a", "b"), "overlap")
        likely = materialize(passing(pairs, sketched, may_be_similar), "overlap")
        # Texts stay where they are: only the sets that may be compared are sent.
        chosen = spark.sparkContext.broadcast(id_filter(likely.select(F.explode(F.array("a", "b")).alias("doc_id"))))
        sets = texts.withColumn("bit", id_bit()).mapInArrow(whole_sets(chosen), "doc_id long, value binary")
        good = passing(likely, sets, are_similar)
        links = materialize(links.unionByName(good), "overlap")

    classes = documents_.where("n_shingles > 0").groupBy("one", "two", "n_shingles").agg(F.min("doc_id").alias("id"))
    groups = (classes.join(components(links), "id", "left")
              .select("one", "two", "n_shingles", F.coalesce("component", "id").alias("component_id")))
    return (documents_.join(groups, ["one", "two", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of near copies among the documents of the folder."""
    return similar_groups(read_table(spark, folder, "documents"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents that stand for their group of near copies: the smallest ``doc_id`` of each."""
    groups = similar_groups(documents)
    return documents.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
