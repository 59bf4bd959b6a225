"""Token counts without tokens: a Viterbi pass that carries only the best score and its piece count.

An Aho-Corasick automaton finds every piece that ends at each character of a word in one pass. Of equal
scores the one with the longest last piece wins, as in SentencePiece's unigram encoder.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.llm.lexicon import SPACE, WORD, Lexicon

#: Words whose counts a worker remembers. Others are counted again.
REMEMBERED_WORDS = 500_000


@lru_cache(maxsize=2)
def word_counter(lexicon: Lexicon) -> Callable[[str], int]:
    """A function that counts the pieces of one word."""
    automaton = ahocorasick.Automaton()
    for text, _, score in lexicon.pieces:
        automaton.add_word(text, (len(text), score))
    automaton.make_automaton()
    single = {text for text, _, _ in lexicon.pieces if len(text) == 1}
    unknown = lexicon.unknown_score

    @lru_cache(maxsize=REMEMBERED_WORDS)
    def count(word: str) -> int:
        best, counts = [0.0], [0]  # for each prefix that has been settled

        def settle(upto: int) -> None:
            """Extend over characters that no piece ends at; each is unknown and counts by its bytes."""
            for char in word[len(best) - 1:upto]:
                best.append(best[-1] + unknown)
                counts.append(counts[-1] + len(char.encode()))

        end, top, length, pieces = -1, 0.0, 0, 0
        for at, (n, score) in automaton.iter(word):
            if at != end:
                if end >= 0:
                    best.append(top)
                    counts.append(pieces)
                settle(at)
                end, length = at, 0
                if word[at] not in single:
                    top, length, pieces = best[at] + unknown, 1, counts[at] + len(word[at].encode())
            candidate = best[at + 1 - n] + score
            if not length or candidate > top or candidate == top and n > length:
                top, length, pieces = candidate, n, counts[at + 1 - n] + 1
        if end >= 0:
            best.append(top)
            counts.append(pieces)
        settle(len(word))
        return counts[-1]

    return count


def count_tokens(text: str | None, count: Callable[[str], int]) -> int:
    """The tokens of a whole text; null and empty texts have none."""
    return sum(map(count, re.findall(WORD, " " + text.replace(SPACE, " ")))) if text else 0


def token_count(spark: SparkSession, text: Column, lexicon: Lexicon) -> Column:
    """Column: the number of pieces in the best unigram segmentation of each text."""
    shared = spark.sparkContext.broadcast(lexicon)  # as large as the vocabulary

    @F.arrow_udf(T.LongType())
    def counted(texts: pa.Array) -> pa.Array:
        count = word_counter(shared.value)
        return pa.array([count_tokens(t.as_py(), count) for t in texts], pa.int64())

    return counted(text)
