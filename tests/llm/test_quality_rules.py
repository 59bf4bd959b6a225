import random
import re

from payrisk.llm import queries
from payrisk.llm.quality_rules import judge_hosts, measure_documents


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_measures(spark):
    rng = random.Random(12)
    texts = [None, "", " \n ", "a", "a a a", "a a a a", "x\nx\n\n \nx ", "\U0001f600 é b", "<b> | #1\r\n<b>"]
    texts += [rng.choice([" ", "\n", "  "]).join(rng.choices([f"w{i}" for i in range(rng.choice([3, 8, 200]))], k=rng.randrange(300)))
              for _ in range(120)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, n_words string")
    rows = measure_documents(docs).orderBy("doc_id").select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert [tuple(r) for r in rows] == [plain_measures(t) for t in texts]


def test_hosts(spark):
    """A large bad host goes as a whole; a small one with the same share of failures doesn't."""
    rows = [("bad", i % 50 > 0) for i in range(2000)] + [(f"good{i % 40}", i % 20 == 0) for i in range(4000)]
    rows += [("small", True), ("small", False), (None, False), (None, True)]
    judged = judge_hosts(spark.createDataFrame(rows, "source string, base_failed boolean")).collect()
    assert len(judged) == len(rows)
    kept = {(r["source"], r["base_failed"]): r["kept"] for r in judged}
    assert not any(v for (_, failed), v in kept.items() if failed)
    assert not kept["bad", False] and kept["small", False] and kept["good1", False] and kept[None, False]


def test_empty_table_and_single_host(spark):
    empty = spark.createDataFrame([], "doc_id int, text string, source string")
    assert judge_hosts(measure_documents(empty)).count() == 0
    one = spark.createDataFrame([("a", False)] * 3, "source string, base_failed boolean")
    assert [r["kept"] for r in judge_hosts(one).collect()] == [True] * 3


def test_good_documents_of_a_bad_host_go(spark, tmp_path):
    """The documents are made up: hardly any of a spam host is long enough; every fifth of the others isn't."""
    good, bad = " ".join(f"word{i}" for i in range(80)), "too short"
    rows = [(i, f"site{i % 10}", bad if i % 50 < 10 else good) for i in range(500)]
    rows += [(1000 + i, "spam", good if i % 10 == 0 else bad) for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    judged = queries.document_quality(spark, str(tmp_path)).collect()
    assert not any(r["kept"] for r in judged if r["doc_id"] >= 1000) and sum(not r["base_failed"] for r in judged if r["doc_id"] >= 1000) == 20
    assert all(r["kept"] != r["base_failed"] for r in judged if r["doc_id"] < 1000)
