"""Removal of passages that repeat, in the same text or in another, by super-k-mer partitioning.

A window is a fixed number of consecutive words. Its minimiser is the run of eight words in it with the
smallest hash. Neighbouring windows mostly share theirs, so a stretch of them travels as one string to
the minimiser's bucket, where sorting shows which windows occur twice. Equal windows have equal
minimisers and so always meet. Two things save traffic: equal texts are handled once, and stretches
travel only if their minimiser occurs elsewhere. A minimiser that very many stretches share would make
too large a bucket; windows of those travel one by one, as digests that Spark counts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.llm.text import filled
from payrisk.session import new_run_dir

WINDOW_WORDS = 35
RUN_WORDS = 8
#: Stretches that one bucket takes, some 50 MB with their windows.
BUCKET_STRETCHES = 10_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
LONG, INT = T.LongType(), T.IntegerType()


def _struct(**fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


def stretches(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and minimiser of each stretch of a text."""
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    run = min(RUN_WORDS, window)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    runs = np.zeros(len(words) - run + 1, np.uint64)
    for k in range(run):
        runs = runs * FACTOR + hashes[k:k + len(runs)]
    runs ^= runs >> np.uint64(29)
    runs *= FACTOR
    inside = np.lib.stride_tricks.sliding_window_view(runs, window - run + 1)
    smallest = inside.argmin(axis=1) + np.arange(len(inside))
    first = np.flatnonzero(np.r_[True, smallest[1:] != smallest[:-1]])
    return first, np.diff(np.r_[first, len(inside)]), runs[smallest[first]].view(np.int64)


def _lists(rows: list[tuple], names: list[str]) -> pa.Array:
    """A list of structs for each text, from a tuple of equally long arrays for each."""
    offsets = np.cumsum([0, *[len(r[0]) for r in rows]])
    columns = [pa.array(np.concatenate([r[i] for r in rows]) if rows else []) for i in range(len(names))]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, names))


def _find_stretches(window: int):
    @F.arrow_udf(T.ArrayType(_struct(start=LONG, n=LONG, minimiser=LONG)))
    def found(texts: pa.Array) -> pa.Array:
        return _lists([stretches(t.as_py().encode().split(), window) for t in texts], ["start", "n", "minimiser"])
    return found


def _pack(window: int):
    @F.arrow_udf(T.ArrayType(_struct(start=LONG, minimiser=LONG, crowded=T.BooleanType(), packed=T.BinaryType(),
                                     packed_id=T.BinaryType())))
    def packed(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        out = []
        for text, parts in zip(texts, wanted, strict=True):
            words = text.as_py().encode().split()
            rows = []
            for p in parts.as_py():
                stretch = b" ".join(words[p["start"]:p["start"] + p["n"] + window - 1])
                rows.append({"start": p["start"], "minimiser": p["minimiser"], "crowded": p["crowded"], "packed": stretch,
                             "packed_id": hashlib.md5(stretch, usedforsecurity=False).digest()})
            out.append(rows)
        return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("minimiser", pa.int64()), ("crowded", pa.bool_()),
                                                 ("packed", pa.binary()), ("packed_id", pa.binary())])))
    return packed


def _window_digests(window: int):
    @F.arrow_udf(T.ArrayType(T.BinaryType()))
    def digests(stretches: pa.Array) -> pa.Array:
        split = (s.as_py().split(b" ") for s in stretches)
        return pa.array([[hashlib.md5(b" ".join(words[i:i + window]), usedforsecurity=False).digest()
                          for i in range(len(words) - window + 1)] for words in split], pa.list_(pa.binary()))
    return digests


def crowded_repeats(stretches: DataFrame, window: int, path: str) -> DataFrame:
    """``packed_id, windows`` for stretches (``packed_id, packed``) whose minimiser is too common for one
    bucket. The digests that occur twice are written to ``path``, so that Spark can split the join on a
    window that fills much of the table."""
    counted = stretches.groupBy("packed_id").agg(F.any_value("packed").alias("packed"), F.count("*").alias("times"))
    windows = counted.select("packed_id", "times", F.posexplode(_window_digests(window)("packed")).alias("at", "digest"))
    windows.groupBy("digest").agg(F.sum("times").alias("times")).filter("times > 1").select("digest").write.parquet(path)
    repeated = stretches.sparkSession.read.parquet(path)
    return windows.join(repeated, "digest").groupBy("packed_id").agg(
        F.collect_list(F.col("at").cast("long")).alias("windows"))


def repeated_windows(bucket: list[tuple[bytes, int]], window: int) -> list[list[int]]:
    """For each stretch of a bucket, given with its number of occurrences, its windows that repeat."""
    found = []
    for s, (packed, times) in enumerate(bucket):
        words = packed.split(b" ")
        ends = np.cumsum([len(w) + 1 for w in words]).tolist()
        begins = [0, *ends]
        found += [(packed[begins[i]:ends[i + window - 1] - 1], s, i, times) for i in range(len(words) - window + 1)]
    found.sort()
    repeats: list[list[int]] = [[] for _ in bucket]
    for k, (text, s, i, times) in enumerate(found):
        if times > 1 or k and found[k - 1][0] == text or k + 1 < len(found) and found[k + 1][0] == text:
            repeats[s].append(i)
    return repeats


def _count_buckets(window: int):
    def run(batches):
        """``minimiser, packed, packed_id, times`` sorted by minimiser in; a row for each repeated window out."""
        bucket, ids, current = [], [], None

        def flush():
            repeats = repeated_windows(bucket, window) if len(bucket) > 1 or bucket and bucket[0][1] > 1 else []
            for packed_id, windows in zip(ids, repeats, strict=False):
                if windows:
                    done[0].append(packed_id)
                    done[1].append(windows)

        for batch in batches:
            done: tuple[list, list] = ([], [])
            for minimiser, packed, packed_id, times in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if minimiser != current:
                    flush()
                    bucket, ids, current = [], [], minimiser
                bucket.append((packed, times))
                ids.append(packed_id)
            yield pa.RecordBatch.from_arrays([pa.array(done[0], pa.binary()), pa.array(done[1], pa.list_(pa.int64()))],
                                             ["packed_id", "windows"])
        done = ([], [])
        flush()
        yield pa.RecordBatch.from_arrays([pa.array(done[0], pa.binary()), pa.array(done[1], pa.list_(pa.int64()))],
                                         ["packed_id", "windows"])
    return run


def keep_words(text: str, repeats: list[int], all_repeat: bool, window: int) -> tuple[int, str]:
    """The number of words of a text and what is left of it, joined by single spaces."""
    words = text.encode().split()
    if all_repeat and len(words) >= window:
        return len(words), ""
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.array(repeats, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    kept = np.flatnonzero(np.cumsum(edges)[:-1] == 0)
    return len(words), b" ".join([words[i] for i in kept]).decode()


def _clean(window: int):
    @F.arrow_udf(_struct(n_words=LONG, kept_text=T.StringType()))
    def cleaned(texts: pa.Array, repeats: pa.Array, copied: pa.Array) -> pa.Array:
        rows = [keep_words(t.as_py(), r.as_py() or [], bool(c.as_py()), window)
                for t, r, c in zip(texts, repeats, copied, strict=True)]
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
                                          ["n_words", "kept_text"])
    return cleaned


def remove_repeated_passages(docs: DataFrame, text_col: str = "text", window: int = WINDOW_WORDS,
                             bucket_stretches: int = BUCKET_STRETCHES) -> DataFrame:
    """Every input row with ``n_words`` and ``kept_text``, the words outside repeated windows.

    A word goes if any window over it has the same words as a window that starts elsewhere in the table,
    the same text included. That is judged on the input, so every copy goes, the first too. Texts
    shorter than a window stay whole; null and blank texts have no words. Input columns named like an
    output give way to it. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = filled(docs[f"`{text_col}`"])
    keyed = docs.select(F.unhex(F.md5(text)).alias("text_id"), text.alias("text"))
    texts = keyed.groupBy("text_id").agg(F.any_value("text").alias("text"))
    found = texts.select("text_id", F.explode(_find_stretches(window)("text")).alias("s")).select("text_id", "s.*")
    run = new_run_dir(spark, "repeated-passages")
    # Written, so that Spark can split the join on a common minimiser.
    found.groupBy("minimiser").count().filter("count > 1").select(
        "minimiser", (F.col("count") > bucket_stretches).alias("crowded")).write.parquet(f"{run}/minimisers")
    wanted = found.join(spark.read.parquet(f"{run}/minimisers"), "minimiser").groupBy("text_id").agg(
        F.collect_list(F.struct("start", "n", "minimiser", "crowded")).alias("wanted"))
    path = f"{run}/stretches"
    texts.join(wanted, "text_id").select("text_id", F.explode(_pack(window)("text", "wanted")).alias("p")) \
        .select("text_id", "p.*").write.parquet(path)

    packed = spark.read.parquet(path)
    buckets = packed.filter("not crowded").groupBy("minimiser", "packed", "packed_id").agg(F.count("*").alias("times"))
    repeats = (buckets.select("minimiser", "packed", "packed_id", "times").repartition("minimiser")
               .sortWithinPartitions("minimiser")
               .mapInArrow(_count_buckets(window), "packed_id binary, windows array<long>"))
    repeats = repeats.union(crowded_repeats(packed.filter("crowded").select("packed_id", "packed"), window, f"{run}/digests"))
    in_texts = packed.select("text_id", "start", "packed_id").join(repeats, "packed_id").groupBy("text_id").agg(
        F.flatten(F.collect_list(F.transform("windows", lambda w: w + F.col("start")))).alias("repeats"))
    copied = keyed.groupBy("text_id").agg((F.count("*") > 1).alias("copied"))
    known = copied.join(in_texts, "text_id", "left").filter("copied or repeats is not null")

    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.unhex(F.md5(text)).alias("text_id"))
    cleaned = rows.join(known, "text_id", "left").select(
        "row", _clean(window)(filled(F.col(f"row.`{text_col}`")), "repeats", "copied").alias("c"))
    results = {"n_words": F.col("c.n_words"), "kept_text": F.col("c.kept_text")}
    return cleaned.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns if c.lower() not in results],
                          *[value.alias(name) for name, value in results.items()])
