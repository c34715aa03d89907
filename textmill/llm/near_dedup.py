"""Near-duplicate documents by SetSketch registers.

A document is its set of word shingles.  Each of its sketch's registers holds
the smallest of the set's exponentially distributed hashes on a logarithmic
scale, cut to a whole number (Ertl, "SetSketch: Filling the Gap between
MinHash and HyperLogLog", 2021).  Documents that agree on a band of registers
are candidates, the likelihood of their registers drops those that cannot be
similar enough, and the rest are compared on their full shingle sets.

Documents with equal sets are one class from the start and only its smallest
id is compared.  In a bucket of candidates, all members are first compared
with one of them; what is then still apart is compared with every member of
other components, in large buckets a block at a time, so no link is lost and
no group is expanded into rows for all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from textmill.llm.graph import components
from textmill.llm.keys import row_key, without_rows
from textmill.llm.store import stored
from textmill.llm.words import PART_BYTES, mixed_bits, parts, run_hashes, word_hashes

# At a similarity of 0.8, 42 bands of 6 miss a pair with a probability of 3 in a million; sets of up to ten shingles,
# whose registers depend on each other, up to 1 in 100,000.
BANDS, BAND_REGISTERS = 42, 6
REGISTERS = 256
# An element visits registers at equal steps, so the registers of a band are taken from all over the sketch.
SCATTERED = np.argsort(mixed_bits(np.arange(REGISTERS, dtype=np.uint64)))
BASE = 1.001
# Registers are cut off at 0 and here; a third of the scale is for minima above 1, the rest for those of large sets.
LARGEST_REGISTER = (1 << 16) - 2
# Log-likelihood that a pair may lose at the wanted similarity before it is dropped (five standard deviations).
DOUBT = 12.5
# Buckets of up to this many members are compared pair by pair, larger ones in blocks of these sizes.
FEW, ASKERS, MEMBERS = 16, 256, 2048


def shingles(text: bytes, size: int) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of ``size`` words, A-Z in lower case.

    A text with fewer words has one shingle of all its words, one without
    words none.
    """
    words = word_hashes(text.lower().split())
    if 0 < len(words) < size:
        return run_hashes(words, len(words))
    return np.unique(run_hashes(words, size))


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of each set: one row a set, 16 bits a register.

    An element's hashes for all registers come in ascending order, each at
    the next register of a random cycle.  An element is done when its next
    hash is above all registers of its set.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    lowest = np.full((len(sets), REGISTERS), np.inf)
    flat = lowest.reshape(-1)
    element = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    cycle = mixed_bits(element + np.uint64(1))
    place, stride = (cycle >> np.uint64(8)) % np.uint64(REGISTERS), cycle >> np.uint64(32) | np.uint64(1)
    height = np.zeros(len(element))
    for k in range(REGISTERS):
        draw = (mixed_bits(element + np.uint64((k + 2) * 0xD1342543DE82EF95 % 2**64)) >> np.uint64(11)) + np.uint64(1)
        height -= np.log(draw * 2.0**-53) / (REGISTERS - k)
        np.minimum.at(flat, owner * REGISTERS + place.astype(np.int64), height)
        open_ = height < lowest.max(axis=1)[owner]
        if not open_.any():
            break
        element, owner, height, stride = element[open_], owner[open_], height[open_], stride[open_]
        place = (place[open_] + stride) % np.uint64(REGISTERS)
    with np.errstate(divide="ignore"):
        scale = np.floor(1 - np.log(lowest) / math.log(BASE)) + LARGEST_REGISTER // 3
    return np.clip(scale, 0, LARGEST_REGISTER).astype("<u2")[:, SCATTERED]


def plausible(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, similarity: float) -> np.ndarray:
    """Whether two sketches allow ``similarity``, by the joint likelihood of their registers.

    Given the sizes of both sets, the numbers of registers that are larger on
    either side or equal have a likelihood for every similarity.
    """
    above, below = (left > right).sum(axis=1)[:, None], (left < right).sum(axis=1)[:, None]
    equal = left.shape[1] - above - below
    u = (n_left / (n_left + n_right))[:, None]
    v = 1 - u
    tried = np.append(np.linspace(0, 1, 101), similarity)[None, :]
    tried = np.minimum(tried, np.minimum(u / v, v / u))

    def differs(share: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.maximum(share, 0) * (BASE - 1) / BASE) / math.log(BASE), 1e-12, 1)

    more, less = differs(u - v * tried), differs(v - u * tried)
    likelihood = above * np.log(more) + below * np.log(less) + equal * np.log(np.maximum(1 - more - less, 1e-12))
    best = likelihood[:, :-1].argmax(axis=1)
    at_best = np.take_along_axis(likelihood, best[:, None], axis=1)[:, 0]
    return (best >= 100 * similarity) | (at_best - likelihood[:, -1] <= DOUBT)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``id``, ``n`` (shingles), ``digest`` of the set and ``registers`` of each row of (id, text)."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                sets = [shingles(text.as_py(), words) for text in part["text"]]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                     pa.array([r.tobytes() for r in sketch(sets)], pa.binary())],
                    names=["id", "n", "digest", "registers"],
                )

    return docs.mapInArrow(sketched, "id long, n long, digest binary, registers binary")


def full_sets(ids: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """``id`` and ``shingles`` of the documents whose ids are in the column ``needed``."""

    def texts_as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                sets = [shingles(text.as_py(), words).view(np.int64) for text in part["text"]]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    texts = docs.join(ids, docs["id"] == ids["needed"], "left_semi")
    # Stored without repeated ids, so that joins can divide the pairs of a document that has very many.
    return stored(texts.mapInArrow(texts_as_sets, "id long, shingles array<long>").dropDuplicates(["id"]), "near-sets", batch_bytes=PART_BYTES)


def linked_in_blocks(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between large families' members that are still in different components.

    ``members`` has the family (``main``, its largest component), ``id`` and
    ``component``.  Members outside the largest component ask all members, a
    block of askers and a block of members at a time.  Only links leave a
    block.
    """
    place = F.xxhash64("id")
    sizes = members.groupBy("main").agg(
        F.ceil(F.count_if(F.col("component") != F.col("main")) / ASKERS).alias("ask_blocks"), F.ceil(F.count(F.lit(1)) / MEMBERS).alias("blocks"))
    placed = stored(
        members.join(sizes, "main").withColumn("ask", F.pmod(place, "ask_blocks")).withColumn("block", F.pmod(place, "blocks")), "near-families")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    asking = placed.where("component <> main").select("main", "ask", every("blocks").alias("block"), "id", "component", F.lit(True).alias("asks"))
    asked = placed.select("main", every("ask_blocks").alias("ask"), "block", "id", "component", F.lit(False).alias("asks"))
    sets = full_sets(placed.select(F.col("id").alias("needed")).distinct(), docs, words)

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, component = table["id"].to_numpy(), table["component"].to_numpy()
        shingles_ = table["shingles"].combine_chunks()
        sizes = shingles_.value_lengths().to_numpy()
        ends = np.cumsum(sizes)
        codes = np.unique(shingles_.flatten().to_numpy(), return_inverse=True)[1]
        has, links = np.zeros(len(codes), bool), []
        for k in np.flatnonzero(asks):
            own = codes[ends[k] - sizes[k] : ends[k]]
            has[own] = True
            common = np.add.reduceat(has[codes], ends - sizes, dtype=np.int64)
            has[own] = False
            close = ~asks & (component != component[k]) & (100 * common >= percent * (sizes + sizes[k] - common))
            links += [(ids[k], i) for i in ids[close]]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(a), "b": pa.array(b)})

    return asking.union(asked).join(sets, "id").groupBy("main", "ask", "block").applyInArrow(compare, "a long, b long")


def confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets are similar enough."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch[c].to_pylist()), "<u2").reshape(-1, REGISTERS) for c in ("ra", "rb"))
                sizes = batch["na"].to_numpy(), batch["nb"].to_numpy()
                fits = pa.array(plausible(left, right, *sizes, percent / 100))
                yield batch.select(["a", "b"]).filter(fits)

    side = {c: classes.select(F.col("id").alias(c), F.col("n").alias(f"n{c}"), F.col("registers").alias(f"r{c}")) for c in "ab"}
    sized = pairs.join(side["a"], "a").join(side["b"], "b").where(
        # The smaller set can't be below the wanted share of the larger.
        f"100 * least(na, nb) >= {percent} * greatest(na, nb)"
    )
    likely = stored(sized.select("a", "b", "na", "nb", "ra", "rb").mapInArrow(kept, "a long, b long"), "near-likely")
    needed = stored(likely.select("a").union(likely.select("b")).distinct().toDF("needed"), "near-compared")
    sets = full_sets(needed, docs, words)
    full = {c: sets.select(F.col("id").alias(c), F.col("shingles").alias(f"s{c}")) for c in "ab"}
    common = F.size(F.array_intersect("sa", "sb"))
    return (
        likely.join(full["a"], "a").join(full["b"], "b")
        .where(100 * common >= percent * (F.size("sa") + F.size("sb") - common)).select("a", "b")
    )


def near_components(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The near-duplicate component of every document: id, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when their shingle sets have a Jaccard similarity of
    at least ``percent``; ``component_id`` is the smallest id that a document
    reaches over links, and that document is kept.  Null, empty and blank
    texts have no shingles and no links.  Rows with a null id are linked with
    nothing and stay.  Rows that repeat an id have one component, that of
    either text.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    every = stored(sketches(texts, words), "near-sketches", batch_bytes=PART_BYTES)
    linkable = every.where("n > 0 and id is not null")
    classes = stored(
        linkable.groupBy("digest").agg(F.min(F.struct("id", "n", "registers")).alias("first")).select("digest", "first.*"),
        "near-classes",
    )
    band = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda k: F.xxhash64(k, F.substring("registers", k * (2 * BAND_REGISTERS) + 1, F.lit(2 * BAND_REGISTERS))),
    )
    banded = classes.select("id", F.explode(band).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.min("id").alias("pivot")).where("members > 1")
    shared = stored(shared, "near-buckets")
    members = stored(banded.join(shared, "bucket").select("bucket", "id", "pivot"), "near-members")
    first = members.where("id <> pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(confirmed(first, classes, texts, words, percent), "near-links")
    found = stored(components(links), "near-first-components")
    placed = stored(
        members.join(found, F.col("id") == F.col("node"), "left").select(
            "bucket", "id", "pivot", F.coalesce("component", "id").alias("component")),
        "near-placed",
    )

    # What is still apart: members outside their bucket's largest component, against all outside their own.
    parts = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("size"))
    main = F.max(F.struct("size", "component"))["component"]
    open_ = parts.groupBy("bucket").agg(main.alias("main"), F.sum("size").alias("total"), F.count(F.lit(1)).alias("parts"))
    open_ = stored(open_.where("parts > 1 and total > 2").select("bucket", "main", "total"), "near-open-buckets")
    left_over = stored(placed.join(open_, "bucket"), "near-left-over")
    few = left_over.where(F.col("total") <= FEW)
    apart = few.where("component <> main").select("bucket", F.col("id").alias("x"), F.col("component").alias("of_x"))
    pairs = apart.join(few, "bucket").where(
        # Pairs with the pivot are compared already; two members that are both apart meet once.
        "of_x <> component and x <> pivot and id <> pivot and (component = main or x < id)"
    )
    rest = pairs.select(F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b")).distinct()
    many = left_over.where(F.col("total") > FEW).select("main", "id", "component").distinct()
    links = links.union(stored(linked_in_blocks(many, texts, words, percent), "near-block-links"))
    links = links.union(stored(confirmed(rest, classes, texts, words, percent), "near-more-links"))
    found = stored(components(links), "near-components")

    owner = classes.select("digest", F.col("id").alias("first"))
    named = owner.join(found, F.col("first") == F.col("node"), "left").select("digest", F.coalesce("component", "first").alias("component"))
    named = stored(named, "near-names")
    component = F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.coalesce("component", "id")).otherwise(F.col("id"))
    return every.drop("registers").join(named, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate component, all columns kept.

    The smallest id stays.  Rows are compared by their own texts, also where
    ids are null or repeat; of rows equal in id and text one stays.
    """
    key = row_key(docs, id_col, text_col)
    keyed = docs.select(key["first"].alias("key"), key.alias("whole_key"), docs[id_col].alias("id"), docs[text_col].alias("text"))
    every = stored(near_components(keyed, id_col="key", text_col="text", **options).select("key", "component_id"), "near-rows")
    linked = every.where("key <> component_id")
    linked = stored(linked.union(linked.select("component_id", "component_id")).distinct(), "near-linked")
    # A null id stays only where its component has no other.
    best = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "key"))
    first = linked.join(keyed.select("key", "id"), "key").groupBy("component_id").agg(best["key"].alias("key"))
    dropped = stored(linked.join(first, "key", "left_anti").select("key"), "near-dropped")
    repeated = every.groupBy("key").count().where("count > 1").select("key")
    repeated = stored(repeated.join(dropped, "key", "left_anti"), "near-repeated")
    # Rows that share half a key by chance can't be told apart here, so they stay.
    decided = stored(keyed.select("key", "whole_key").join(dropped.union(repeated), "key", "left_semi").distinct(), "near-decided")
    single = decided.groupBy("key").agg(F.min("whole_key").alias("whole_key"), F.count(F.lit(1)).alias("rows")).where("rows = 1")
    dropped, repeated = (keys.join(single, "key").select("whole_key") for keys in (dropped, repeated))
    return without_rows(docs, dropped, id_col, text_col, repeated)
