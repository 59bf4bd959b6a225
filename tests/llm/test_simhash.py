import random

import xxhash

from payrisk.llm import simhash
from payrisk.llm.simhash import drop_near_copies, fingerprint_of, near_duplicate_groups


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = lowered.encode().split()
    if not words:
        return 0
    shingles = [words[i:i + 3] for i in range(len(words) - 2)] or [words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    rng = random.Random(4)
    texts = [None, "", " \n", "One", "one Two", "ÉÀ É b C", *(" ".join(rng.choices(["Ab", "c", "É", "d e"], k=n)) for n in range(40))]
    for text in texts:
        assert fingerprint_of(text) % 2**64 == plain_fingerprint(text)


def signed(value):
    return value - 2**64 if value >> 63 else value


def groups_by_all_pairs(rows):
    parent = {p: p for _, p in rows}
    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    prints = list(parent)
    for i, a in enumerate(prints):
        for b in prints[:i]:
            if ((a ^ b) % 2**64).bit_count() <= 3:
                parent[root(a)] = root(b)
    smallest = {}
    for doc_id, p in rows:
        smallest[root(p)] = min(doc_id, smallest.get(root(p), doc_id))
    return {doc_id: smallest[root(p)] for doc_id, p in rows}


def test_groups_match_all_pairs(spark):
    """Chains of neighbours, a dense bucket with hundreds of fingerprints, and strangers."""
    rng, prints = random.Random(5), [0, 0, 1, 7, 15, 2**63, 2**64 - 1]
    for _ in range(60):
        p = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 8)):
            prints.append(p)
            for b in rng.sample(range(64), rng.randrange(1, 6)):
                p ^= 1 << b
    base = rng.getrandbits(64)
    prints += [base ^ rng.getrandbits(9) for _ in range(300)]
    rng.shuffle(prints)
    rows = [(i, signed(p)) for i, p in enumerate(prints)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, fingerprint long"))
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == groups_by_all_pairs(rows)


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(6)
    long = [f"w{rng.randrange(10**6)}" for _ in range(2000)]
    near = [*long[:1000], "changed", *long[1001:]]
    rows = [(3, " ".join(long), 1), (2, " ".join(near), 1), (2, " ".join(near), 1), (5, "other words altogether here", 1),
            (None, "", 1), (8, None, 1), (9, " ", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 5, 8]
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_an_id_may_repeat_with_another_text(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (1, "five six seven eight"), (2, "one two three four"), (None, "nine ten")],
                                 "doc_id long, text string")
    assert sorted(map(tuple, drop_near_copies(docs).collect()), key=str) == [
        (1, "five six seven eight"), (1, "one two three four"), (None, "nine ten")]


def test_texts_are_not_stored_to_find_near_copies(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(simhash, "new_run_dir", lambda *_: str(tmp_path))
    rng = random.Random(8)
    docs = spark.createDataFrame([(i, " ".join(f"w{rng.randrange(10**9)}" for _ in range(5000))) for i in range(40)], "doc_id long, text string")
    assert drop_near_copies(docs).count() == 40
    texts = docs.selectExpr("sum(length(text))").first()[0]
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet") if f.is_file()) < texts / 10
