from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from payrisk.llm.exact_dedup import PREFIX_CHARS, drop_exact_copies, mark_exact_copies

LONG = "x" * (PREFIX_CHARS + 10)
ROWS = [(1, "a b", "k"), (5, "a b", None), (3, "a b", "k"), (2, None, "k"), (4, "", "k"), (6, "a  b", "k"),
        (7, LONG + "1", "k"), (8, LONG + "2", "k"), (9, LONG + "1", "k"), (9, LONG + "1", "k"), (None, "alone", "k"),
        (None, "a b", "k"), (10, "é", "k"), (11, "é", "k")]
SCHEMA = "doc_id long, text string, keep_id string"


def test_marks_match_grouping_by_text(spark):
    groups = defaultdict(list)
    for doc_id, text, _ in ROWS:
        groups[text or ""].append(doc_id)
    newest = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = sorted(((i, newest[t or ""], len(groups[t or ""]), i == newest[t or ""]) for i, t, _ in ROWS), key=str)
    marked = mark_exact_copies(spark.createDataFrame(ROWS, SCHEMA))
    assert sorted(map(tuple, marked.select("doc_id", "keep_id", "group_size", "kept").collect()), key=str) == expected


def test_extra_outputs_are_computed_from_the_input(spark):
    marked = mark_exact_copies(spark.createDataFrame(ROWS, SCHEMA), outputs={"digest": F.sha2("text", 256)})
    assert {r["digest"] for r in marked.filter("doc_id = 5").collect()} == {sha256(b"a b").hexdigest()}


def test_one_row_for_each_text_stays(spark):
    kept = drop_exact_copies(spark.createDataFrame(ROWS, SCHEMA))
    assert kept.columns == ["doc_id", "text", "keep_id"]
    rows = kept.collect()
    assert len(rows) == len({t or "" for _, t, _ in ROWS})
    assert {r["doc_id"] for r in rows} == {5, 4, 6, 8, 9, None, 10, 11}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mark_exact_copies(empty).count() == drop_exact_copies(empty).count() == 0
