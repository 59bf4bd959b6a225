"""SentencePiece encoding and decoding as relations.

Texts are cut into parts where no piece holds the two neighbouring characters, since no segmentation
crosses such a place; so each part lies within a word and the spaces before it. Each distinct part is
segmented once: its substrings, as long as a piece that begins like them, are joined to the piece table;
the matches are the edges of the part's lattice, and a fold over them finds the best path. Texts are then
put together from the pieces of their parts: frequent ones come from a table of limited size that every
executor holds, the rest, if any, through a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, wraps
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.llm.lexicon import SPACE, Lexicon
from payrisk.llm.text import filled
from payrisk.session import new_run_dir

#: Parts whose pieces every executor holds: some 40 bytes each in a Python worker. One with many pieces
#: counts as several.
FREQUENT_PARTS = 3_000_000
#: Pieces of a part that counts once.
USUAL_PIECES = 32
#: Bytes of texts that a worker cuts or puts together at a time; a longer text goes alone.
STRETCH_BYTES = 2_000_000
#: Characters of the longest part that goes by its own text; longer ones go by a hash.
LABEL_LENGTH = 40
#: Characters of a part whose substrings are taken together.
PART_BLOCK = 32
#: Edges folded together at least; a part with more is folded alone.
FOLD_EDGES = 200_000
#: Bits for the place of a character within its part.
PLACE_BITS = 30


def inner_pairs(lexicon: Lexicon) -> frozenset[str]:
    """Neighbouring characters that some piece holds together."""
    return frozenset(text[i:i + 2] for text, _, _ in lexicon.pieces for i in range(len(text) - 1))


@lru_cache(2)
def _pair_table(pairs: frozenset[str]) -> tuple[np.ndarray, np.ndarray]:
    """The number of each character that occurs in a pair, and for each two numbers whether they are one."""
    chars = sorted(set("".join(pairs)))
    number = np.zeros(0x110000, np.int32)
    number[[ord(c) for c in chars]] = np.arange(1, len(chars) + 1)
    held = np.zeros((len(chars) + 1, len(chars) + 1), bool)
    for a, b in pairs:
        held[number[ord(a)], number[ord(b)]] = True
    return number, held


def _stretches(sizes: np.ndarray) -> list[tuple[int, int]]:
    """First row and number of rows of stretches that hold some STRETCH_BYTES each."""
    starts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // STRETCH_BYTES)) + 1).tolist()]
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], len(sizes)], strict=True)]


def cut_texts(texts: pa.Array, pairs: frozenset[str]) -> tuple[pa.Array, np.ndarray]:
    """The parts of all texts in order, and where each text's parts begin among them, with their number last."""
    number, held = _pair_table(pairs)
    spaced = pc.binary_join_element_wise("", pc.replace_substring(texts.cast(pa.string()), SPACE, " "), " ")
    spaced = pc.if_else(pc.equal(texts, ""), "", spaced)
    offsets = np.frombuffer(spaced.buffers()[1], np.int32)[spaced.offset:][:len(spaced) + 1] if len(spaced) else np.zeros(1, np.int32)
    data = spaced.buffers()[2] if offsets[-1] else pa.py_buffer(b"")
    raw = np.frombuffer(data, np.uint8)[:offsets[-1]]
    begins = (raw & 0xC0) != 0x80  # of characters, then of parts
    chars = number[np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), "<u4")]
    cut = np.ones(len(chars), bool)
    cut[1:] = ~held.ravel()[chars[:-1] * len(held) + chars[1:]]
    begins[begins] = cut
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    bounds = np.append(np.flatnonzero(begins), len(raw)).astype(np.int32)
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), data), np.searchsorted(bounds, offsets)


def distinct_parts(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``label, part, n`` for each distinct part of the texts, ``n`` being how often it occurs.

    Long parts have a hash as their label.
    """
    pairs = texts.sparkSession.sparkContext.broadcast(inner_pairs(lexicon))  # as large as the vocabulary

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [cut_texts(batch.column(0).slice(*s), pairs.value)[0].value_counts()
                      for s in _stretches(pc.binary_length(batch.column(0)).to_numpy())]
            table = pa.concat_tables(pa.table({"part": c.field("values"), "n": c.field("counts")}) for c in counts)
            merged = table.group_by("part", use_threads=False).aggregate([("n", "sum")])
            yield from pa.table({"part": merged["part"], "n": merged["n_sum"]}).to_batches(max_chunksize=100_000)

    parts = texts.filter("text != ''").select("text").mapInArrow(counted, "part string, n long")
    label = F.when(F.length("part") <= LABEL_LENGTH, F.col("part")).otherwise(F.sha2("part", 256))
    # Each part becomes many rows, so small partitions must stay apart: hence their number.
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return parts.repartition(partitions, "part").groupBy("part").agg(F.sum("n").alias("n")).select(
        label.alias("label"), "part", "n")


def best_paths(edges: pa.Table) -> pa.Table:
    """``label, n, ids`` for each part: the pieces of the best path through its lattice.

    Each edge is a piece that ends at the character ``place``. The edges of a part follow each other by
    ``place``; the first one has its ``label`` and ``n``. Of equal scores the longest last piece wins, as in
    SentencePiece.
    """
    place, length, score, ids = (edges[c].to_numpy() for c in ("place", "length", "score", "id"))
    end = place & (1 << PLACE_BITS) - 1
    first = np.flatnonzero(end == 1)  # one for each part, since a piece that ends there has one character
    sizes = end[np.append(first[1:], len(end)) - 1]
    origin = np.cumsum(sizes + 1) - sizes - 1
    to = np.repeat(origin, np.diff(np.append(first, len(end)))) + end
    best, last = np.zeros(len(first) + sizes.sum()), np.zeros(len(first) + sizes.sum(), np.int64)
    by_end = np.argsort(end, kind="stable")
    steps = np.append(0, np.cumsum(np.bincount(end)[1:]))
    for a, b in zip(steps[:-1], steps[1:], strict=True):  # all parts' first characters, then all second ones, and so on
        edge = by_end[a:b]
        at = to[edge]
        begins = np.flatnonzero(np.diff(at, prepend=-1))
        reached = best[at - length[edge]] + score[edge]
        top = np.maximum.reduceat(reached, begins)
        wins = reached == np.repeat(top, np.diff(np.append(begins, b - a)))
        best[at[begins]] = top
        last[at[begins]] = np.maximum.reduceat(np.where(wins, (length[edge].astype(np.int64) << 40) + edge, 0), begins) & (1 << 40) - 1
    part, at, back = np.arange(len(first)), origin + sizes, []
    while len(part):
        back.append((part, last[at]))
        at = at - length[last[at]]
        part, at = part[at > origin[part]], at[at > origin[part]]
    part, edge = (np.concatenate(x) for x in zip(*reversed(back), strict=True))
    path = pa.array(ids[edge[np.argsort(part, kind="stable")]], pa.int32())
    ends = np.append(0, np.cumsum(np.bincount(part)))
    heads = edges.select(["label", "n"]).take(pa.array(first))
    return heads.append_column("ids", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), path))


def _fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``best_paths`` of many parts at a time, none of them divided."""
    waiting, edges, enough = [], 0, FOLD_EDGES
    for batch in batches:
        waiting.append(batch)
        edges += batch.num_rows
        if edges >= enough:
            table = pa.Table.from_batches(waiting)
            parts = table["place"].to_numpy() >> PLACE_BITS
            whole = int(np.searchsorted(parts, parts[-1]))
            if whole:
                yield from best_paths(table.slice(0, whole)).to_batches()
            waiting, edges = table.slice(whole).to_batches(), len(table) - whole
            enough = max(FOLD_EDGES, 2 * edges)
    if edges:
        yield from best_paths(pa.Table.from_batches(waiting)).to_batches()


def piece_table(spark: SparkSession, lexicon: Lexicon) -> DataFrame:
    """``piece, id, score``. An Arrow table, unlike a list of rows, needs no Python workers of its own."""
    pieces, ids, scores = zip(*lexicon.pieces, strict=True)
    return spark.createDataFrame(pa.table({"piece": pa.array(pieces, pa.string()), "id": pa.array(ids, pa.int32()), "score": pa.array(scores, pa.float64())}))


def _utf8_ids(code: Column, byte_ids: tuple[int, ...]) -> Column:
    """The pieces for the bytes of one character, given by its code point."""
    low = lambda shift: F.shiftright(code, shift).bitwiseAND(63) + 128
    as_bytes = (F.when(code < 0x80, F.array(code))
                .when(code < 0x800, F.array(F.shiftright(code, 6) + 0xC0, low(0)))
                .when(code < 0x10000, F.array(F.shiftright(code, 12) + 0xE0, low(6), low(0)))
                .otherwise(F.array(F.shiftright(code, 18) + 0xF0, low(12), low(6), low(0))))
    return F.transform(as_bytes, lambda b: F.get(F.lit(list(byte_ids)), b))


def substrings(parts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``part_number, label, n, end, length, piece`` for each substring of the parts that may be a piece.

    The longest piece with the same first three characters bounds its length.
    """
    reach: dict[str, int] = {}
    for text, _, _ in lexicon.pieces:
        reach[text[:3]] = max(reach.get(text[:3], 0), len(text))
    most = pa.table({"first": pa.array(reach.keys(), pa.string()), "most": pa.array(reach.values(), pa.int32())})
    bounds = F.broadcast(parts.sparkSession.createDataFrame(most))  # as large as the vocabulary
    # Long parts are cut into blocks with the characters behind them: finding a substring takes as long as
    # it lies deep.
    block = F.sequence(F.lit(0), F.floor((F.length("part") - 1) / PART_BLOCK).cast("int"))
    blocks = parts.select("part_number", "label", "n", "part", F.explode(block).alias("block")).select(
        "part_number", "label", "n", "block", F.substring("part", F.col("block") * PART_BLOCK + 1, F.lit(PART_BLOCK + lexicon.longest)).alias("stretch"))
    starts = blocks.select("*", F.explode(F.sequence(F.lit(1), F.least(F.length("stretch"), F.lit(PART_BLOCK)))).alias("start"))
    starts = starts.withColumn("first", F.substring("stretch", F.col("start"), F.lit(3))).join(bounds, "first", "left")
    most = F.least(F.coalesce("most", F.lit(2)), F.length("stretch") - F.col("start") + 1)
    return starts.select("*", F.explode(F.sequence(F.lit(1), most)).alias("length")).select(
        "part_number", "label", "n", (F.col("block") * PART_BLOCK + F.col("start") + F.col("length") - 1).alias("end"), "length",
        F.substring("stretch", F.col("start"), F.col("length")).alias("piece"))


def encode_parts(parts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``label, n, ids`` for each row of ``distinct_parts``.

    A character that no piece covers gets an edge with a negative id made of its code point, and
    becomes the pieces of its bytes in the end.
    """
    spans = substrings(parts.withColumn("part_number", F.monotonically_increasing_id() % (1 << 63 - PLACE_BITS)), lexicon)
    # The piece table is as large as the vocabulary. Broadcast joins leave a part's rows in its partition.
    edges = spans.join(F.broadcast(piece_table(parts.sparkSession, lexicon)), "piece", "left").filter("id is not null or length = 1")
    lattice = edges.select(
        (F.shiftleft("part_number", PLACE_BITS) + F.col("end")).alias("place"), F.when(F.col("end") == 1, F.col("label")).alias("label"), "n",
        "length", F.coalesce("score", F.lit(lexicon.unknown_score)).alias("score"), F.coalesce("id", -1 - F.ascii("piece")).alias("id"))
    best = lattice.sortWithinPartitions("place").mapInArrow(_fold, "label string, n long, ids array<int>")
    unknown = F.exists("ids", lambda i: i < 0)
    spelled = F.flatten(F.transform("ids", lambda i: F.when(i < 0, _utf8_ids(-1 - i, lexicon.byte_ids)).otherwise(F.array(i))))
    return best.select("label", "n", F.when(unknown, spelled).otherwise(F.col("ids")).alias("ids"))


class HeldParts(NamedTuple):
    """Parts with their pieces: those of the k-th label are ``ids[offsets[k]:offsets[k + 1]]``."""
    labels: pa.Array
    offsets: np.ndarray
    ids: np.ndarray


def _frequent(parts: DataFrame, most: int) -> tuple[HeldParts, bool]:
    """The most frequent parts, ``most`` at the most, and whether these are all."""
    room = F.sum(1 + F.floor(F.size("ids") / USUAL_PIECES)).alias("room")
    total, least = 0, None
    for row in parts.groupBy("n").agg(room).orderBy(F.desc("n")).limit(most).collect():
        total += row["room"]
        if total > most:
            break
        least = row["n"]
    if least is None:
        return HeldParts(pa.array([], pa.string()), np.zeros(1, np.int32), np.zeros(0, np.int32)), False
    table = parts.filter(F.col("n") >= least).select("label", "ids").toArrow()
    labels, ids = table["label"].combine_chunks(), table["ids"].combine_chunks()
    offsets = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy())).astype(np.int32)
    return HeldParts(labels, offsets, ids.flatten().to_numpy()), parts.filter(F.col("n") < least).isEmpty()


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of each run, one run behind the other."""
    ends = np.cumsum(sizes, dtype=np.int32)
    return np.repeat((starts - (ends - sizes)).astype(np.int32), sizes) + np.arange(sizes.sum(), dtype=np.int32)


def _find_parts(texts: pa.Array, pairs: frozenset[str], held: HeldParts) -> tuple[pa.Array, np.ndarray, list]:
    """The labels of the texts' distinct parts, the place of each among the held ones (-1: none), and for
    each stretch of texts the numbers of its parts and where each text's parts begin."""
    cut = [(parts.dictionary_encode(), begins) for parts, begins in (
        cut_texts(texts.slice(*s), pairs) for s in _stretches(pc.binary_length(texts).to_numpy()))]
    numbered = pa.chunked_array([parts for parts, _ in cut]).unify_dictionaries()
    labels = numbered.chunk(numbered.num_chunks - 1).dictionary
    long = pc.greater(pc.utf8_length(labels), LABEL_LENGTH)
    hashes = [sha256(part.encode()).hexdigest() for part in labels.filter(long).to_pylist()]
    labels = pc.replace_with_mask(labels, long, pa.array(hashes, pa.string()))
    found = pc.fill_null(pc.index_in(held.labels, value_set=labels), -1).to_numpy()  # a hash table of few labels
    places = np.full(len(labels), -1)
    places[found[found >= 0]] = np.flatnonzero(found >= 0)
    return labels, places, [(parts.indices.to_numpy(), begins) for parts, (_, begins) in zip(numbered.chunks, cut, strict=True)]


def _releasing(function: Callable) -> Callable:
    """The function, giving back what Arrow holds in reserve after each call. Workers outlive their stage,
    and would keep it from the next one."""
    @wraps(function)
    def called(*args):
        result = function(*args)
        pa.default_memory_pool().release_unused()
        return result
    return called


def _lists(ends: list[np.ndarray], values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], *ends]), pa.int32()), values)


def encode_texts(docs: DataFrame, lexicon: Lexicon, text_col: str = "text", frequent_parts: int = FREQUENT_PARTS,
                 keep_text: bool = True) -> DataFrame:
    """Every input row with ``ids``, the pieces of its text's best unigram segmentation.

    Null and empty texts have no pieces. Repeated rows are encoded alike. An input column ``ids`` gives
    way to the output. An empty table gives an empty result. Without ``keep_text`` the texts are left out
    of the result. Texts are moved only if the executors can't hold all distinct parts.
    """
    spark = docs.sparkSession
    text = filled(docs[f"`{text_col}`"])
    path = f"{new_run_dir(spark, 'piece-encoding')}/parts"
    encode_parts(distinct_parts(docs.select(text.alias("text")), lexicon), lexicon).write.parquet(path)
    parts = spark.read.parquet(path)
    held, all_held = _frequent(parts, frequent_parts)
    known = spark.sparkContext.broadcast((inner_pairs(lexicon), held))

    @F.arrow_udf(T.ArrayType(T.StringType()))
    @_releasing
    def other_parts(texts: pa.Array) -> pa.Array:
        """The labels of each text's parts that aren't held, in order."""
        labels, places, stretches = _find_parts(texts, *known.value)
        others, ends, total = [], [], 0
        for numbers, begins in stretches:
            other = places[numbers] < 0
            ends.append(total + np.append(0, np.cumsum(other))[begins[1:]])
            others.append(numbers[other])
            total += len(others[-1])
        return _lists(ends, labels.take(pa.array(np.concatenate(others))))

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    @_releasing
    def all_pieces(texts: pa.Array, others: pa.Array) -> pa.Array:
        """The pieces of each text; ``others`` has those of its parts that aren't held, in order."""
        held = known.value[1]
        held_sizes = np.append(np.diff(held.offsets), 0)
        _, places, stretches = _find_parts(texts, *known.value)
        ids, ends, total, row = [], [], 0, 0
        for numbers, begins in stretches:
            rest = others.slice(row, len(begins) - 1).flatten()
            at = places[numbers]
            starts, sizes, pieces = held.offsets[at], held_sizes[at], held.ids
            if len(rest):
                rest_sizes = pc.list_value_length(rest).to_numpy()
                starts[at < 0] = len(pieces) + np.cumsum(rest_sizes) - rest_sizes
                sizes[at < 0] = rest_sizes
                pieces = np.concatenate([pieces, rest.flatten().to_numpy()])
            before = np.append(0, np.cumsum(sizes))
            ids.append(pieces[_runs(starts, sizes)])
            ends.append(total + before[begins[1:]])
            total += len(ids[-1])
            row += len(begins) - 1
        return _lists(ends, pa.array(np.concatenate(ids), pa.int32()))

    left_out = {"ids"} if keep_text else {"ids", text_col.lower()}
    kept = [c for c in docs.columns if c.lower() not in left_out]
    if all_held:
        others = F.lit(None).cast("array<array<int>>")
        return docs.select(*[docs[f"`{c}`"] for c in kept], all_pieces(text, others).alias("ids"))
    text_id = F.unhex(F.md5(text)).alias("text_id")
    rest = docs.select(text_id, F.posexplode(other_parts(text)).alias("at", "label")).join(parts, "label")
    rest = rest.groupBy("text_id").agg(F.sort_array(F.collect_set(F.struct("at", "ids"))).alias("rest"))
    rows = docs.select(F.struct(F.lit(0).alias("_"), *[docs[f"`{c}`"] for c in kept]).alias("row"), text.alias("text"), text_id)
    return rows.join(rest, "text_id", "left").select(
        *[F.col(f"row.`{c}`").alias(c) for c in kept], all_pieces(F.col("text"), F.col("rest.ids")).alias("ids"))


def decode_ids(spark: SparkSession, ids: Column, lexicon: Lexicon) -> Column:
    """Column: the text of each list of pieces; a null list gives null.

    Gives back the text that was encoded, but for the model's own space mark, which becomes a space.
    """
    pieces = {i: text.encode() for text, i, _ in lexicon.pieces} | {i: bytes([b]) for b, i in enumerate(lexicon.byte_ids)}
    sizes = np.array([len(pieces.get(i, b"")) for i in range(max(pieces) + 1)], np.int32)
    data = np.frombuffer(b"".join(pieces[i] for i in sorted(pieces)), np.uint8)
    shared = spark.sparkContext.broadcast((np.cumsum(sizes) - sizes, sizes, data))  # as large as the vocabulary

    def joined(lists: pa.Array) -> pa.Array:
        starts, sizes, data = shared.value
        ids = lists.flatten().to_numpy()
        if len(ids) and not (ids.min() >= 0 and sizes[ids].all()):
            raise ValueError("an id is not that of a text piece")
        rows = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy()))
        offsets = np.append(0, np.cumsum(sizes[ids]))[rows]
        filled = np.diff(offsets) > 0
        whole = np.delete(data[_runs(starts[ids], sizes[ids])], offsets[:-1][filled])  # without the space put in front
        offsets -= np.append(0, np.cumsum(filled))
        texts = pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(whole)])
        texts = pc.if_else(lists.is_valid(), texts, None)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # bytes that make no character
            return pa.array([None if t is None else t.decode(errors="replace") for t in texts.to_pylist()], pa.string())

    @F.arrow_udf(T.StringType())
    def decoded(lists: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy() * 4
        return pa.concat_arrays([joined(lists.slice(*s)) for s in _stretches(sizes)])

    return decoded(ids)
