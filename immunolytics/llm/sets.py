"""Similarity join of documents on their word shingles, with adaptive prefixes that ask for several matches.

Two documents link when 100 * |A and B| >= 75 * |A or B| for their sets of
distinct shingles. All links between different sets are either found or
implied: a pair is left unverified only when both documents already are in one
component, or when a bound rules a link out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immunolytics.llm.common import broadcast_if_small, read_table, text_blocks
from immunolytics.llm.components import connected_components
from immunolytics.llm.shingles import mixed, shingle_hashes
from immunolytics.session import ship_package

# Counters of the frequency sketch. They only order shingles and estimate costs: collisions cost time, not links.
SKETCH_BITS = 20
# Longest prefix extension, and so the most matches asked of a pair.
MOST_MATCHES = 2
# Ids that are broadcast rather than shuffled against the texts: 16 MB.
_IDS = 1_000_000


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def shingle_sketch(docs: DataFrame, width: int) -> np.ndarray:
    """Shingle counts over all texts in ``2 ** SKETCH_BITS`` hashed counters.

    Every task adds up its own texts; the counters are then summed in slices,
    so what a task or the driver holds does not depend on the size of the table.
    """
    piece = 1 << 12

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch["text"]):
                counts += np.bincount(_cells(shingle_hashes(data, offsets, width)[0]), minlength=len(counts))
        if counts.any():
            parts = counts.astype(np.int64).reshape(-1, piece)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts))), pa.array([p.tobytes() for p in parts])], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch["slice"].to_pylist(), batch["counts"].to_pylist()):
                sums[at] = sums.get(at, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         ["slice", "counts"])

    schema = "slice long, counts binary"
    sketch = np.zeros((1 << SKETCH_BITS) // piece * piece, np.int64).reshape(-1, piece)
    for row in docs.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect():
        sketch[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return np.minimum(sketch.ravel(), 2**31 - 1).astype(np.int32)


def prefix_length(size: int, matches: int) -> int:
    """Shingles, rarest first, among which two linked documents share at least ``matches`` (or all they have)."""
    return min(size, size - -(-3 * size // 4) + matches)


def choose_prefix(counts: np.ndarray, usual: float) -> int:
    """The number of matches to ask for, given the sketch counts of a document's shingles, rarest first.

    A longer prefix brings more candidates per shingle but each must match more
    often, so about ``sum of counts / matches`` of them remain to be verified.
    Counts up to what unrelated shingles leave in a counter are taken as none.
    """
    size, best, least = len(counts), 1, np.inf
    if size < 8:
        return 1
    excess = np.cumsum(np.maximum(counts[:prefix_length(size, MOST_MATCHES)] - usual, 0))
    for matches in range(1, MOST_MATCHES + 1):
        met = excess[prefix_length(size, matches) - 1]
        cost = met * 0.1 + met / matches
        if cost < least:
            best, least = matches, cost
    return best


def shingle_prefixes(docs: DataFrame, sketch: np.ndarray, width: int) -> DataFrame:
    """Per row: ``n_shingles``, ``set_id`` (a 64-bit digest of the set), ``matches``, ``common`` and the ``prefix``, rarest first.

    ``common`` is the mean logarithm of the prefix's counts, in sixteenths: the less a
    document has of its own, the higher.
    """
    shared = docs.sparkSession.sparkContext.broadcast(sketch)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        usual = counts.mean() + 4 * np.sqrt(counts.mean()) + 1
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"]):
                hashes, at = shingle_hashes(data, offsets, width)
                rows, tokens = [], []
                for begin, end in zip(at[:-1], at[1:]):
                    own = np.unique(hashes[begin:end])
                    seen = counts[_cells(own)]
                    order = np.argsort(np.minimum(seen, 65535).astype(np.uint16), kind="stable")
                    matches = choose_prefix(seen[order], usual)
                    order = order[:prefix_length(len(own), matches)]
                    digest = mixed(np.array([own.sum(dtype=np.uint64) ^ np.uint64(len(own)), np.bitwise_xor.reduce(own) if len(own) else 0], np.uint64))
                    tokens.append(own[order].view(np.int64))
                    rows.append((len(own), int((digest[0] ^ (digest[1] << np.uint64(1))).view(np.int64)), matches,
                                 int(16 * np.log2(seen[order] + 1).mean()) if len(own) else 0))
                ends = np.cumsum([0, *map(len, tokens)])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(rows)), *map(pa.array, zip(*rows)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(tokens)))],
                    ["doc_id", "n_shingles", "set_id", "matches", "common", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(
        prefixes, "doc_id long, n_shingles long, set_id long, matches long, common long, prefix array<long>")


def _needed(a: str, b: str) -> str:
    """Shingles that sets of sizes ``a`` and ``b`` must share to link."""
    return f"ceil(3 * ({a} + {b}) / 7)"


def parity_words(own: np.ndarray) -> np.ndarray:
    """A bitmap of at least two bits per shingle; a bit is set when an odd number of shingles fall on it.

    Bits in which the bitmaps of two sets differ are never more than the
    shingles that only one of the sets has. A bitmap of double length folds to
    the shorter one by combining its halves.
    """
    length = 1 << max(0, (len(own) // 32).bit_length())
    odd = np.bincount((own & np.uint64(length - 1)).astype(np.int64) * 64 + (own >> np.uint64(58)).astype(np.int64), minlength=64 * length) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def compared(pairs: DataFrame, members: DataFrame, docs: DataFrame, width: int, summary: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``pairs`` (``src``, ``dst`` set ids) with the size and the ``summary`` of both sets: ``m``, ``a`` and ``n``, ``b``.

    Only texts that stand in a pair are read again. While the pairs are few
    enough to be sent to every task, each summary is shuffled once, to its ``src``.
    """
    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"]):
                hashes, at = shingle_hashes(data, offsets, width)
                own = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
                words = [summary(o).view(np.int64) for o in own]
                yield pa.RecordBatch.from_arrays(
                    [batch["set_id"].slice(row, len(own)), pa.array([len(o) for o in own], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, words)]), pa.int32()), pa.array(np.concatenate(words)))],
                    ["set_id", "size", "words"])

    def side(name: str, size: str, words: str) -> DataFrame:
        wanted = pairs.select(F.col(name).alias("set_id")).distinct()
        chosen = members.join(wanted, "set_id", "left_semi").select("set_id", F.col("first_id").alias("_id")).checkpoint()
        return (docs.join(broadcast_if_small(chosen, _IDS), "_id").select("set_id", "text")
                .mapInArrow(summaries, "set_id long, size long, words array<long>").toDF(name, size, words))

    return side("dst", "n", "b").join(broadcast_if_small(pairs, _IDS), "dst").join(side("src", "m", "a"), "src")


def possible(pairs: DataFrame, members: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """The pairs that parity bitmaps, a thirtieth of the sets in size, do not rule out. No link is lost."""
    length = "least(size(a), size(b))"
    folded = [f"if(size({x}) > {length}, zip_with(slice({x}, 1, {length}), slice({x}, {length} + 1, {length}), (p, q) -> p ^ q), {x})" for x in "ab"]
    differing = f"aggregate(zip_with({folded[0]}, {folded[1]}, (p, q) -> bit_count(p ^ q)), 0, (total, bits) -> total + bits)"
    return (compared(pairs, members, docs, width, parity_words)
            .filter(f"100 * least(m, n) >= 75 * greatest(m, n) and 7 * {differing} <= m + n").select("src", "dst").checkpoint())


def verified(pairs: DataFrame, members: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """The pairs (``src``, ``dst`` set ids) that link, by exact intersection of their shingle sets."""
    both = compared(pairs, members, docs, width, lambda own: own).withColumn("shared", F.size(F.array_intersect("a", "b")))
    return both.filter("100 * shared >= 75 * (m + n - shared)").select("src", "dst")


def shingle_components(docs: DataFrame, width: int = 5) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` (size of its set) and ``component_id`` (smallest id reachable by links).

    Documents with equal sets form one class and are compared once. Texts with
    fewer than ``width`` words count as one shingle; null texts and texts
    without words have none and link with nothing. Ids are expected to be
    unique; a row without an id, or repeating one, is kept as a row but the
    smallest id of its component names it.

    1. All shingles are counted in a fixed-size sketch, and each document sends
       out its rarest ones, more of them when they are common.
    2. Among the documents that share a prefix shingle, each is compared with
       the one that has least of its own, unless the place of the shared
       shingle rules a link out. This joins near copies of one text without
       forming their pairs.
    3. What is left are pairs in different components. They are formed only if
       sizes and positions of the shared shingles leave room for a link, and
       verified only if they match as often as their prefixes ask and small
       bitmaps of their sets do not rule the link out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text")
    prefixes = shingle_prefixes(docs, shingle_sketch(docs, width), width)
    # The prefixes are computed twice, as storing them takes half the size of the texts.
    rows = prefixes.select("doc_id", "n_shingles", "set_id").checkpoint()
    members = (rows.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id")).filter("first_id is not null"))
    by_token = Window.partitionBy("token").orderBy(F.desc("common"), "set_id")
    postings = (prefixes.filter("n_shingles > 0 and doc_id is not null")
                .select("set_id", F.col("n_shingles").cast("int").alias("n"), F.col("matches").cast("int").alias("matches"), F.col("common").cast("int").alias("common"),
                        F.posexplode("prefix").alias("position", "token"))
                .withColumns({"hub": F.first(F.struct("set_id", "n", "position")).over(by_token), "previous": F.lag("set_id").over(by_token),
                              "next": F.lead("set_id").over(by_token)})
                .filter("(previous is null or previous != set_id) and (hub.set_id != set_id or next is not null)")
                .select("token", "set_id", "n", "matches", "position", "hub").checkpoint())
    numbered = docs.withColumnRenamed("doc_id", "_id")
    near = (postings.filter(f"""hub.set_id != set_id and 100 * least(n, hub.n) >= 75 * greatest(n, hub.n)
                            and least(n - position, hub.n - hub.position) >= {_needed('n', 'hub.n')}""")
            .select(F.col("hub.set_id").alias("src"), F.col("set_id").alias("dst")).distinct().checkpoint())
    links = verified(near, members, numbered, width).checkpoint()
    labels = connected_components(links)
    # Shingles that only one component holds bring no new pairs.
    holders = Window.partitionBy("token")
    placed = (postings.drop("hub").join(labels.withColumnRenamed("id", "set_id"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id"))
              .withColumns({"first": F.min("component").over(holders), "last": F.max("component").over(holders)})
              .filter("first != last").drop("first", "last").checkpoint())
    # Components that meet in a shingle, with the best sizes and positions of their members.
    groups = placed.groupBy("token", "component").agg(F.min("n").alias("low"), F.max("n").alias("high"),
                                                      F.max(F.col("n") - F.col("position")).alias("room"))
    a, b = groups.alias("a"), groups.alias("b")
    meetings = a.join(b, F.expr(f"""a.token = b.token and a.component < b.component and 100 * a.high >= 75 * b.low and 100 * b.high >= 75 * a.low
        and least(a.room, b.room) + {MOST_MATCHES - 1} >= {_needed('a.low', 'b.low')}""")).select(
        F.col("a.token").alias("met"), F.col("a.component").alias("one"), F.col("b.component").alias("other"),
        F.col("b.low").alias("low"), F.col("b.high").alias("high"), F.col("b.room").alias("room"))
    x, y = placed.alias("x"), placed.alias("y")
    # Only members that the other component's best sizes and positions leave room for go on.
    left = (meetings.join(x, F.expr(f"""x.token = met and x.component = one and 100 * x.n >= 75 * low and 100 * high >= 75 * x.n
                and least(x.n - x.position, room) + x.matches - 1 >= {_needed('x.n', 'low')}"""))
            .select("met", "other", *[F.col(f"x.{c}").alias(f"x_{c}") for c in ("set_id", "n", "matches", "position")]))
    candidates = left.join(y, F.expr(f"""y.token = met and y.component = other and 100 * least(x_n, y.n) >= 75 * greatest(x_n, y.n)
        and least(x_n - x_position, y.n - y.position) + least(x_matches, y.matches) - 1 >= {_needed('x_n', 'y.n')}"""))
    pairs = (candidates.groupBy(F.col("x_set_id").alias("src"), F.col("y.set_id").alias("dst"))
             .agg(F.count("*").alias("found"), F.first(F.least("x_matches", "y.matches")).alias("asked"), F.first(F.least("x_n", "y.n")).alias("smaller"))
             .filter("found >= least(asked, ceil(0.75 * smaller))").select("src", "dst").checkpoint())
    labels = connected_components(links.unionByName(verified(possible(pairs, members, numbered, width), members, numbered, width)))
    names = (members.join(labels.withColumnRenamed("id", "set_id"), "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")).checkpoint())
    smallest = names.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = names.join(smallest, "component").select("set_id", "component_id")
    return (rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
            .join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def shingle_component_report(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicate documents: five-word shingles, Jaccard similarity of 0.75 or more."""
    return shingle_components(read_table(spark, folder, "documents"))
