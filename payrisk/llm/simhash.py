"""SimHash near-deduplication: 64-bit fingerprints that differ in a few bits mark similar texts.

Fingerprints within the radius agree on half of their six blocks of bits, whichever half that is, so
each goes into one bucket for every choice of three blocks. Buckets are compared bit-sliced: bit
planes are stored vertically, one machine word holds a bit of 64 fingerprints, and carry-save counters
add up 64 distances at a time.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.llm.text import filled, one_of_each
from payrisk.operators.components import connected_components
from payrisk.session import new_run_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BITS = 64
#: First bit and width of each block. Any three differing bits leave three blocks untouched.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
BUCKET_CHOICES = tuple(combinations(BLOCKS, len(BLOCKS) - MAX_BITS))
#: Bit planes read between two looks at whether a block can be abandoned.
PLANES_PER_LOOK = 8
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint: each bit is set if over half of the shingles' hashes have it."""
    words = (text or "").encode().lower().split()  # bytes: lowers and splits at ASCII only
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    hashed, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((hashed(join(words[i:i + shingle_words]), SEED) for i in range(n)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 65536):
        ones += np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


@F.arrow_udf(T.LongType())
def simhash(text: pa.Array) -> pa.Array:
    """Column function: the fingerprint of each text; null and blank texts have fingerprint 0."""
    return pa.array([fingerprint_of(t.as_py()) for t in text], pa.int64())


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row b holds bit b of all values, 64 values to a word."""
    padded = np.zeros(-(-len(values) // BITS) * BITS, np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def within_radius(differences, radius: int = MAX_BITS) -> np.ndarray:
    """Words whose bits say which distances stay within a radius of up to 3.

    ``differences`` yields, for each bit plane, words with the positions that differ. Two carry-save
    counters hold each distance; a third word remembers those that went beyond 3.
    """
    ones = twos = over = None
    for b, plane in enumerate(differences):
        if ones is None:
            ones, twos, over = plane.copy(), np.zeros_like(plane), np.zeros_like(plane)
            continue
        carry = ones & plane
        ones ^= plane
        over |= twos & carry
        twos ^= carry
        if b % PLANES_PER_LOOK == 0 and (over == ALL).all():
            return np.zeros_like(over)
    beyond = {3: over, 2: over | (ones & twos), 1: over | twos, 0: over | twos | ones}[radius]
    return ~beyond


def _positions(words: np.ndarray, n: int) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(words.view(np.uint8), bitorder="little")[:n])


def _later(planes: np.ndarray, by: int) -> np.ndarray:
    """The planes moved so that position i holds what position i + by held (by < 64)."""
    moved = planes >> np.uint64(by)
    moved[:, :-1] |= planes[:, 1:] << np.uint64(BITS - by)
    return moved


def bucket_links(keys: np.ndarray, prints: np.ndarray, radius: int = MAX_BITS, few: int = 16
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is within the radius in each bucket; rows come sorted by key.

    Small buckets are compared all at once: every row with the next, the one after, and so on. In a
    large one each fingerprint is compared with those not reached yet, starting from the ones just
    reached, so a group of near copies takes one link for each member.
    """
    n, left, right = len(keys), [], []
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if n else np.array([], int)
    sizes = np.diff(np.r_[starts, n])
    small = np.repeat(sizes <= few, sizes)
    rows = np.flatnonzero(small & np.repeat(sizes > 1, sizes))
    k, p = keys[rows], prints[rows]
    planes = bit_planes(p)
    for by in range(1, min(few, len(rows))):
        same = k[by:] == k[:-by]
        if not same.any():
            break
        near = _positions(within_radius(planes ^ _later(planes, by), radius), len(rows) - by)
        near = near[same[near]]
        left.append(p[near])
        right.append(p[near + by])
    for start, size in zip(starts[sizes > few], sizes[sizes > few], strict=True):
        rest, reached = prints[start:start + size], []
        while len(rest):
            if not reached:
                reached, rest = [rest[-1]], rest[:-1]
            planes, gone = bit_planes(rest), np.zeros(len(rest), bool)
            # the planes serve many comparisons, until half of their fingerprints have been reached
            while reached and 2 * gone.sum() <= len(rest) and len(rest):
                one = reached.pop()
                flips = np.where((one >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1), ALL, np.uint64(0))
                near = _positions(within_radius((row ^ flip for row, flip in zip(planes, flips, strict=True)), radius),
                                  len(rest))
                near = near[~gone[near]]
                gone[near] = True
                left.append(np.full(len(near), one))
                right.append(rest[near])
                reached.extend(rest[near])
                if not reached and not gone.all():
                    seed = int(np.flatnonzero(~gone)[-1])
                    gone[seed] = True
                    reached.append(rest[seed])
            rest = rest[~gone]
    if not left:
        return prints[:0], prints[:0]
    return np.concatenate(left), np.concatenate(right)


def _links_in_buckets(batches):
    """Sorted ``bucket, fingerprint`` rows in, links out. A bucket may span batches."""
    held = None

    def links(table):
        a, b = bucket_links(table["bucket"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64))
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]).combine_chunks() if held else table
        keys = table["bucket"].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield links(table.slice(0, cut))
        held = table.slice(cut)
    if held:
        yield links(held)


def _bucket(fingerprint: Column, table: int) -> Column:
    """A number for the choice of blocks and their bits, which together take up to 38 bits."""
    bits = F.lit(0).cast("long")
    for first, width in BUCKET_CHOICES[table]:
        bits = F.shiftleft(bits, width).bitwiseOR(
            F.shiftrightunsigned(fingerprint, first).bitwiseAND(F.lit((1 << width) - 1).cast("long")))
    return bits.bitwiseOR(F.lit(table << 33).cast("long"))


def similar_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """``fingerprint, component`` for every fingerprint that links to another one.

    Links join fingerprints at up to 3 differing bits; a component holds all that links reach.
    """
    distinct = fingerprints.select("fingerprint").distinct()
    buckets = F.array(*[_bucket(F.col("fingerprint"), t) for t in range(len(BUCKET_CHOICES))])
    spread = distinct.select(F.explode(buckets).alias("bucket"), "fingerprint")
    links = (spread.repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(_links_in_buckets, "a long, b long"))
    return connected_components(links).select(F.col("node").alias("fingerprint"), "component")


def near_duplicate_groups(fingerprints: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every row of ``fingerprints`` (an id and ``fingerprint``) with ``component_id``.

    That is the smallest id among the documents that links reach, itself included. Equal fingerprints
    always link, those of blank texts too. Null ids count only where a component has no other. An
    empty table gives an empty result.
    """
    linked = similar_fingerprints(fingerprints)
    rows = fingerprints.join(linked, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = rows.groupBy("component").agg(F.min(id_col).alias("component_id"))
    return rows.join(smallest, "component").select(*fingerprints.columns, "component_id")


def drop_near_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    The result has the input's columns. Of rows that share the smallest id one stays. Documents without
    near copies aren't moved. The input is read three times; store it first where it costs more than that.
    """
    spark, run = docs.sparkSession, new_run_dir(docs.sparkSession, "near-copies")
    text = filled(docs[f"`{text_col}`"])
    # An id may repeat with another text, so a hash of the text helps to find the row again.
    keys = [docs[f"`{id_col}`"].alias("id"), F.xxhash64(text).alias("text_hash")]
    docs.select(*keys, simhash(text).alias("fingerprint")).write.parquet(f"{run}/fingerprints")
    printed = spark.read.parquet(f"{run}/fingerprints")
    grouped = printed.join(similar_fingerprints(printed), "fingerprint", "left").select(
        "id", "text_hash", F.coalesce("component", "fingerprint").alias("group"))
    shared = grouped.groupBy("group").count().filter("count > 1")
    # Written, so that Spark knows the table's true size when it picks the join below.
    grouped.join(shared, "group", "left_semi").dropDuplicates(["id", "text_hash"]).write.parquet(f"{run}/members")
    members = spark.read.parquet(f"{run}/members")
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), *keys)
    rows = rows.join(members, rows["id"].eqNullSafe(members["id"]) & (rows["text_hash"] == members["text_hash"]), "left")
    return one_of_each(rows.select("row", "group"), F.min_by("row", F.struct(F.col(f"row.`{id_col}`").isNull(), f"row.`{id_col}`")))
