"""Near-duplicate documents: SetSketch registers propose links, full shingle sets confirm them.

Every document is a set of word shingles.  A SetSketch keeps, for each of its registers, the
smallest of one exponential variate per shingle, truncated to an integer on a logarithmic
scale.  Registers of two sets merge by taking maxima, and the share of equal registers grows
with the Jaccard similarity of the sets.

- Documents with the same set are one node, however many copies there are.
- Nodes that agree on a band of four of the first 128 registers are candidates.  Only
  candidates get all 512 registers, which the estimates need.
- Each candidate is first compared with its likeliest mates only, which joins a large group of
  near copies by a few links for each member.
- What is left are candidates from different components.  In large groups, sets whose rarest
  shingles rule out every other component are left aside.  The others are compared in blocks of
  bounded size that hold the texts too, so pairs are confirmed where they are found and only links
  that join two components leave a block.
- Links count only once confirmed on the full sets.

A pair at a similarity of 0.85 shares no band with a probability below 1e-10.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomatlas.llm.stored import stored, text_mark
from roomatlas.llm.textblocks import (FOLDED_SYMBOLS, Block, blocks, mix, prefix_hash, span_hash, window_hash,
                                      word_spans)
from roomatlas.operators.components import connected_components

REGISTERS = 512
#: Bands of four registers of 16 bits, so a band is one 64-bit number.
BANDS = 32
BANDED = 4 * BANDS
BASE = 1.001
RATE = 20.0
LARGEST = 2 ** 16 - 1
#: Candidates stay if their estimate is at most so many standard errors below the threshold.  Of
#: links right at the threshold, the estimate of fewer than one in 10**11 lies further below.
MARGIN = 7
#: Buckets of up to so many nodes are compared by a join; larger ones in blocks of this size.
BLOCK = 64
WIDE_BLOCK = 512
#: A block also gets smaller as its sets get larger: this many shingles fill one.
WIDE_SHINGLES = 1 << 20
#: Members of a crowded bucket that each node is first compared with on full sets.
MATES = 3

_MULTIPLIERS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, and where each text's begin.

    A text with fewer than ``width`` words has one shingle, all its words.
    """
    starts, ends = word_spans(block)
    words = span_hash(prefix_hash(block.data, FOLDED_SYMBOLS), starts, ends)
    first = np.searchsorted(starts, block.offsets)
    counts = np.diff(first)
    hashes = window_hash(words, width)
    text = np.repeat(np.arange(len(block)), counts)[:len(hashes)]
    inside = np.arange(len(hashes)) + width <= first[text + 1]
    text, hashes = text[inside], hashes[inside]
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole = [window_hash(words[first[i]:first[i + 1]], counts[i])[0] ^ np.uint64(counts[i]) for i in short]
    text = np.concatenate([text, short])
    hashes = np.concatenate([hashes, np.array(whole, dtype=np.uint64)])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    text, hashes = text[new], hashes[new]
    return hashes, np.searchsorted(text, np.arange(len(block) + 1))


def registers(hashes: np.ndarray, starts: np.ndarray, count: int = REGISTERS) -> np.ndarray:
    """The first ``count`` SetSketch registers of consecutive non-empty sets, one row per set."""
    lowest = np.empty((len(starts), count), dtype=np.uint64)
    for j, factor in enumerate(_MULTIPLIERS[:count]):
        lowest[:, j] = np.minimum.reduceat(hashes * factor, starts)
    smallest = -np.log1p(-(lowest.astype(np.float64) + 1) / 2.0 ** 64 * (1 - 2.0 ** -53)) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, LARGEST).astype(np.uint16)


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity from the registers and sizes of pairs of sets."""
    above, below = (a > b).sum(axis=-1), (a < b).sum(axis=-1)
    equal = a.shape[-1] - above - below
    u = size_a / (size_a + size_b)
    v = 1 - u

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    def likelihood(j: np.ndarray) -> np.ndarray:
        more, less = chance(u - v * j), chance(v - u * j)
        tiny = 1e-300
        return (above * np.log(more + tiny) + below * np.log(less + tiny)
                + equal * np.log(np.maximum(1 - more - less, 0) + tiny))

    low, high = np.zeros_like(u), np.minimum(u / v, v / u)
    for _ in range(20):
        third = (high - low) / 3
        rising = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(rising, low + third, low), np.where(rising, high, high - third)
    return (low + high) / 2


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "_text"):
            hashes, first = shingle_sets(block, width)
            sizes = np.diff(first)
            some = np.flatnonzero(sizes)
            keys: list[bytes | None] = [None] * len(block)
            bands: list[np.ndarray | None] = [None] * len(block)
            if len(some):
                found = registers(hashes, first[:-1][some], BANDED).view(np.int64)
                sums = np.stack([np.add.reduceat(mix(hashes ^ np.uint64(k)), first[:-1][some]) for k in (1, 2)], 1)
                for i, row, key in zip(some, found, sums):
                    keys[i], bands[i] = key.tobytes(), row
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("_id"), block.rows.column("_mark"), pa.array(sizes), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["_id", "_mark", "size", "node", "bands"])
    return run


def _all_registers(width: int):
    """Set size and all registers of texts with at least one word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "_text"):
            hashes, first = shingle_sets(block, width)
            if len(block):
                found = list(registers(hashes, first[:-1]).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [block.rows.column("node"), pa.array(np.diff(first)), pa.array(found, pa.list_(pa.int64()))],
                    names=["node", "size", "registers"])
    return run


def _registers_of(column: pa.ListArray | pd.Series) -> np.ndarray:
    flat = column.flatten().to_numpy() if isinstance(column, pa.ListArray) else np.concatenate(column.to_list())
    return np.ascontiguousarray(flat, dtype=np.int64).view(np.uint16).reshape(-1, REGISTERS)


def _sets(width: int):
    """The shingle hashes of each node's text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "_text"):
            hashes, first = shingle_sets(block, width)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("node"), block.rows.column("component"),
                 pa.LargeListArray.from_arrays(first, hashes.view(np.int64)).cast(pa.list_(pa.int64()))],
                names=["node", "component", "shingles"])
    return run


def _estimates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        if rows.num_rows:
            near = estimate(*(_registers_of(rows.column(f"registers_{s}")) for s in "ab"),
                            *(rows.column(f"size_{s}").to_numpy().astype(float) for s in "ab"))
            yield pa.RecordBatch.from_arrays([rows.column("a"), rows.column("b"), pa.array(near)],
                                             names=["a", "b", "near"])


def _estimated(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(sketches.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"),
                                        F.col("registers").alias(f"registers_{side}")), side)
    return pairs.mapInArrow(_estimates, "a binary, b binary, near double")


def _confirm(width: int, threshold: int):
    """Pairs of texts whose shingle sets reach the threshold, in whole numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                one, two = (next(blocks(iter([rows]), f"text_{s}", 1 << 62)) for s in "ab")
                (left, at), (right, to) = shingle_sets(one, width), shingle_sets(two, width)
                linked = []
                for i in range(rows.num_rows):
                    x, y = left[at[i]:at[i + 1]], right[to[i]:to[i + 1]]
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * both >= threshold * (len(x) + len(y) - both))
                yield pa.RecordBatch.from_arrays([rows.column("a"), rows.column("b")],
                                                 names=["a", "b"]).filter(pa.array(linked))
    return run


def _likeliest_mates(lowest: float, mates: int):
    """The likeliest ``mates`` of each node in a part of a crowded bucket, if they may reach the threshold."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        regs, sizes, nodes = _registers_of(rows["registers"]), rows["size"].to_numpy(float), rows["node"].to_numpy()
        ones, others = [np.zeros(0, int)], [np.zeros(0, int)]
        for i in range(len(rows)):
            equal = (regs == regs[i]).sum(axis=1)
            close = _close(equal, lowest)
            close[i] = False
            some = np.flatnonzero(close)
            some = some[np.argsort(-equal[some], kind="stable")[:mates]]
            ones.append(np.full(len(some), i))
            others.append(some)
        one, two = np.concatenate(ones), np.concatenate(others)
        if len(one):
            near = estimate(regs[one], regs[two], sizes[one], sizes[two]) >= lowest
            one, two = one[near], two[near]
        return pd.DataFrame({"a": nodes[one], "b": nodes[two]}, dtype=object)
    return run


def _close(equal: np.ndarray, lowest: float) -> np.ndarray:
    """Whether so many equal registers leave an estimate of ``lowest`` possible."""
    return equal >= (lowest - 0.05) * REGISTERS


def _joining_links(lowest: float, width: int, threshold: int):
    """Links between the components of one block of a crowded bucket, confirmed on full sets.

    Nodes that ask are compared with those that are asked, each pair in the first band that it
    shares.  Components joined by a link count as one from then on, so a block returns fewer links
    than it has nodes, however many of its pairs are alike.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        asks, nodes = rows["asks"].to_numpy(bool), rows["node"].to_numpy()
        asking, asked = np.flatnonzero(asks), np.flatnonzero(~asks)
        label = pd.factorize(rows["component"])[0]
        regs, band = _registers_of(rows["registers"]), int(rows["band"].iloc[0])
        theirs, keys = regs[asked], regs.view(np.int64)[:, :band]
        pairs = {}
        for i in asking:
            some = asked[_close((theirs == regs[i]).sum(axis=1), lowest) & (label[asked] != label[i])]
            some = some[~(keys[some] == keys[i]).any(axis=1)]
            if len(some):
                pairs[i] = some
        ones, others = [], []
        if pairs:
            texts = pa.RecordBatch.from_arrays([pa.array(rows["_text"], pa.large_string())], names=["_text"])
            hashes, first = shingle_sets(next(blocks(iter([texts]), "_text", 1 << 62)), width)
            distinct, shingle = np.unique(hashes, return_inverse=True)
            sizes, mine = np.diff(first), np.zeros(len(distinct), dtype=bool)
        for i, some in pairs.items():
            some = some[label[some] != label[i]]
            own = shingle[first[i]:first[i + 1]]
            mine[own] = True
            both = np.array([np.count_nonzero(mine[shingle[first[j]:first[j + 1]]]) for j in some], dtype=np.int64)
            mine[own] = False
            some = some[100 * both >= threshold * (sizes[i] + sizes[some] - both)]
            joined, at = np.unique(label[some], return_index=True)
            ones += [i] * len(at)
            others += some[at].tolist()
            label[np.isin(label, joined)] = label[i]
        return pd.DataFrame({"a": nodes[ones], "b": nodes[others]} if ones else {"a": [], "b": []}, dtype=object)
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = 80,
                    width: int = 5) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets have a Jaccard similarity of ``threshold``
    percent or more; ``component_id`` is the smallest id reachable over links.  ``kept`` marks
    the document with that id.  Words are runs of characters other than white space, compared
    with A-Z lower-cased.

    A document without words (or with a null text) has an empty set, is linked with nothing and
    is kept.  Among documents without an id, a whole component is kept or none of it: it is kept
    if no member has an id.  Rows that repeat the kept id are kept too.
    """
    text = F.col(text_col)
    named = docs.select(F.col(id_col).alias("_id"), text_mark(text).alias("_mark"), text.alias("_text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    sketched = stored(named.mapInArrow(_sketch(width), f"_id {id_type}, _mark binary, size bigint, node binary, "
                                                       "bands array<bigint>"), "set-sketches")
    nodes = stored(sketched.where("node is not null").groupBy("node")
                   .agg(F.min_by(F.struct("_id", "_mark", "size", "bands"), F.struct("_id", "_mark")).alias("r"))
                   .select("node", "r.*"), "distinct-sets")

    members = nodes.select("node", F.posexplode(F.slice("bands", 1, BANDS)).alias("band", "value"))
    buckets = (members.groupBy("band", "value")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.min(F.struct(F.xxhash64("node", "band").alias("order"), "node")).alias("first"))
               .where("n > 1").select("band", "value", "n", F.col("first.node").alias("mate")))
    shared = stored(members.join(buckets, ["band", "value"]), "shared-bands")

    texts = _texts_of(named, nodes, shared)
    sketches = stored(texts.mapInArrow(_all_registers(width), "node binary, size bigint, registers array<bigint>"),
                      "candidate-sketches")
    share = threshold / 100
    lowest = share - MARGIN * (share * (1 - share) / REGISTERS) ** 0.5
    mates = shared.where("node <> mate").select(F.col("node").alias("a"), F.col("mate").alias("b")).distinct()
    best = (_estimated(mates, sketches).where(F.col("near") >= lowest)
            .groupBy("a").agg(F.max_by("b", "near").alias("b")))
    best = _ordered_pairs(best.unionByName(_crowded_mates(shared, sketches, lowest)))
    links = _confirmed(best, texts, width, threshold)

    grouped = connected_components(links)
    placed = (shared.join(grouped, "node", "left")
              .select("node", "band", "value", "n", F.coalesce("component", "node").alias("component")))
    open_buckets = (placed.groupBy("band", "value").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                    .where("x <> y").select("band", "value"))
    placed = stored(placed.join(open_buckets, ["band", "value"], "left_semi"), "open-bands")
    links = (links.unionByName(_confirmed(_candidates(placed, sketches, lowest), texts, width, threshold))
             .unionByName(_crowded_links(placed, sketches, texts, lowest, width, threshold)))

    return _labelled(sketched, connected_components(links), id_col)


def _texts_of(named: DataFrame, nodes: DataFrame, shared: DataFrame) -> DataFrame:
    """One text for every node that shares a band with another."""
    wanted = nodes.join(shared.select("node").distinct(), "node", "left_semi") \
        .select("node", F.col("_id").alias("_id2"), F.col("_mark").alias("_mark2"))
    found = named.join(wanted, F.col("_id").eqNullSafe(F.col("_id2")) & (F.col("_mark") == F.col("_mark2")))
    return stored(found.select("node", "_text"), "candidate-texts").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, threshold: int) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("node").alias(side), F.col("_text").alias(f"text_{side}")), side)
    return stored(pairs.mapInArrow(_confirm(width, threshold), "a binary, b binary"), "confirmed-links")


def _candidates(placed: DataFrame, sketches: DataFrame, lowest: float) -> DataFrame:
    """Pairs of one bucket of up to ``BLOCK`` nodes but different components that may reach the threshold."""
    few = placed.where(F.col("n") <= BLOCK).select("node", "band", "value", "component")
    other = few.select(F.col("node").alias("b"), "band", "value", F.col("component").alias("theirs"))
    pairs = (few.withColumnRenamed("node", "a").join(other, ["band", "value"])
             .where("a < b and component <> theirs").select("a", "b").distinct())
    return _estimated(pairs, sketches).where(F.col("near") >= lowest).select("a", "b")


def _ordered_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _part(parts: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(parts)).cast("int")


def _by_block(rows: DataFrame, *keys: str):
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *keys).groupBy(*keys)


def _crowded_mates(shared: DataFrame, sketches: DataFrame, lowest: float) -> DataFrame:
    """Each node's likeliest mates from its own part of every bucket of more than ``BLOCK`` nodes."""
    many = (shared.where(F.col("n") > BLOCK).withColumn("parts", F.ceil(F.col("n") / WIDE_BLOCK).cast("int"))
            .select("node", "band", "value", _part("parts").alias("part")).join(sketches, "node"))
    return _by_block(many, "band", "value", "part").applyInPandas(_likeliest_mates(lowest, MATES), "a binary, b binary")


def _linkable(placed: DataFrame, texts: DataFrame, width: int, threshold: int) -> DataFrame:
    """Nodes of crowded buckets whose rarest shingles leave a link to another component possible.

    With all sets in one order, two sets share at most what follows their first common shingle in
    either.  Rare shingles come first, so copies with too many changes of their own meet nobody.
    Possible mates are looked up by set size and place, of which a shingle has few, however many
    nodes hold it.
    """
    many = placed.where(F.col("n") > BLOCK).select("node", "component").distinct()
    sets = stored(many.join(texts, "node").mapInArrow(
        _sets(width), "node binary, component binary, shingles array<bigint>"), "crowded-sets")
    held = sets.select("node", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    common = stored(held.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1"),
                    "common-shingles")
    # Shingles that no other set holds come before all of these.
    ordered = (held.join(common, "shingle").groupBy("node", "component", "size")
               .agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("common")))
    needed = F.ceil(F.col("size") * threshold / 100).cast("int")
    rare = F.slice("common", 1, F.greatest(F.size("common") - needed + 1, F.lit(0)))
    rare = stored(ordered.select("node", "component", "size", F.size("common").alias("all"), F.posexplode(rare))
                  .select("node", "component", "size", "col.shingle", (F.col("all") - F.col("pos")).alias("rest")),
                  "rare-shingles")
    places = stored(rare.groupBy("shingle", F.col("size").alias("their_size"), F.col("rest").alias("their_rest"))
                    .agg(F.min("component").alias("low"), F.max("component").alias("high")), "shingle-places")
    enough = F.least("rest", "their_rest") * (100 + threshold) >= (F.col("size") + F.col("their_size")) * threshold
    other = (F.col("component") != F.col("low")) | (F.col("component") != F.col("high"))
    found = rare.join(places, (rare["shingle"] == places["shingle"]) & enough & other, "left_semi")
    return found.select("node").distinct()


def _crowded_links(placed: DataFrame, sketches: DataFrame, texts: DataFrame, lowest: float, width: int,
                   threshold: int) -> DataFrame:
    """Confirmed links between the components of every bucket of more than ``BLOCK`` nodes.

    The nodes outside a bucket's largest component ask all nodes, so a bucket that is nearly one
    component costs little more than its size.
    """
    many = placed.where(F.col("n") > BLOCK).join(
        stored(_linkable(placed, texts, width, threshold), "linkable-nodes"), "node", "left_semi")
    share = 1 / F.lit(WIDE_BLOCK) + F.col("size") / WIDE_SHINGLES
    components = (many.join(sketches.select("node", "size"), "node").groupBy("band", "value", "component")
                  .agg(F.sum(share).alias("blocks")))
    largest = (components.groupBy("band", "value")
               .agg(F.max(F.struct("blocks", "component")).alias("top"), F.sum("blocks").alias("all"))
               .select("band", "value", F.col("top.component").alias("main"), F.ceil("all").cast("int").alias("parts"),
                       F.greatest(F.ceil(F.col("all") - F.col("top.blocks")), F.lit(1)).cast("int").alias("asking_parts")))
    many = many.join(stored(largest, "largest-components"), ["band", "value"])
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    asked = (many.withColumn("asks", F.lit(False)).withColumn("asked", _part("parts"))
             .withColumn("asking", every("asking_parts")))
    asking = (many.where("component <> main").withColumn("asks", F.lit(True)).withColumn("asked", every("parts"))
              .withColumn("asking", _part("asking_parts")))
    full = asked.unionByName(asking).join(sketches.select("node", "registers"), "node").join(texts, "node")
    links = _by_block(full, "band", "value", "asking", "asked").applyInPandas(
        _joining_links(lowest, width, threshold), "a binary, b binary")
    return stored(links, "crowded-links")


def _labelled(sketched: DataFrame, grouped: DataFrame, id_col: str) -> DataFrame:
    rows = (sketched.select("_id", "size", "node").join(grouped, "node", "left")
            .select("_id", "size", F.coalesce("component", "node").alias("component")))
    # Both are stored, so that the join can be split where one component has very many rows.
    rows = stored(rows, "component-rows")
    smallest = stored(rows.where("component is not null").groupBy("component").agg(F.min("_id").alias("lowest")),
                      "component-ids")
    return (rows.join(smallest, "component", "left")
            .select("_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("component").isNull(), F.col("_id")).otherwise(F.col("lowest")).alias("component_id"))
            .withColumn("kept", F.col("_id").eqNullSafe(F.col("component_id")))
            .withColumnRenamed("_id", id_col))
