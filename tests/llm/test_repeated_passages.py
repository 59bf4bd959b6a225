import random
from collections import Counter

from payrisk.llm.repeated_passages import remove_repeated_passages


def left_over(texts, window):
    """What stays of each text, found by counting every window."""
    split = [(t or "").encode().split() for t in texts]
    counts = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    kept = []
    for words in split:
        gone = {i + k for i in range(len(words) - window + 1) if counts[tuple(words[i:i + window])] > 1 for k in range(window)}
        kept.append((len(words), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return kept


def check(spark, texts, window, **limits):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r["doc_id"]: (r["n_words"], r["kept_text"]) for r in remove_repeated_passages(docs, window=window, **limits).collect()}
    assert [got[i] for i in range(len(texts))] == left_over(texts, window)


def test_random_texts_of_few_words(spark):
    rng = random.Random(1)
    check(spark, [" ".join(rng.choices("abcd", k=rng.randrange(40))) for _ in range(60)], 5)


def test_passages_shared_in_different_surroundings(spark):
    rng = random.Random(2)
    word = lambda: f"w{rng.randrange(10**6)}"
    common = [word() for _ in range(30)]
    texts = [" ".join([word() for _ in range(rng.randrange(50))] + common[rng.randrange(4):rng.randrange(15, 30)]
                      + [word() for _ in range(50)]) for _ in range(80)]
    texts += [texts[0], texts[0], " ".join(common)]
    check(spark, texts, 12)
    check(spark, texts, 12, bucket_stretches=20)


def test_odd_texts(spark):
    check(spark, [None, "", " \n\t ", "a", "a " * 500, "é è   x y z", "é è  \nx  y z", "x y z", "p q r s"], 3)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
