"""Encoding, decoding and token counts against the sentencepiece library's own unigram encoder."""
import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from payrisk.llm import queries
from payrisk.llm.lexicon import lexicon_of, rank_score
from payrisk.llm.piece_encoding import decode_ids, distinct_parts, encode_parts, encode_texts, piece_table
from payrisk.llm.token_counts import count_tokens, token_count, word_counter

WORDS = ["the", "an" * 40, "transaction", "fraud", "été", "Straße", "日本語", "\U0001f600", "x" * 70, "a-b_c", "12345", "\t", "\n\n", "Zażółć", "\x00"]


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    model = sentencepiece_model_pb2.ModelProto()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    for piece in model.pieces:
        if piece.type == 1:
            piece.score = rank_score(-piece.score)
    model.trainer_spec.model_type = 1
    return model


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    mixed = [rng.choice(["", " ", "  "]).join(rng.choices(WORDS, k=rng.randrange(1, 15))) + rng.choice(["", " ", "   "]) for _ in range(150)]
    return [None, "", " ", "    ", "a", "word " * 3000, "y" * 700, *mixed]


def test_ids_counts_and_round_trip(spark, model, texts):
    lexicon, library = lexicon_of(model), sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    expected = [library.encode(t) if t else [] for t in texts]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    for frequent in (0, 20, 100_000):
        rows = {r["doc_id"]: r for r in encode_texts(docs, lexicon, frequent_parts=frequent)
                .withColumn("back", decode_ids(spark, F.col("ids"), lexicon)).collect()}
        assert [rows[i]["ids"] for i in range(len(texts))] == expected
        assert [rows[i]["back"] for i in range(len(texts))] == [t or "" for t in texts]
    counted = docs.select("doc_id", token_count(spark, F.col("text"), lexicon).alias("n")).orderBy("doc_id").collect()
    assert [r["n"] for r in counted] == [len(ids) for ids in expected]


def test_counts_of_random_characters(model):
    lexicon, library = lexicon_of(model), sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    rng, count = random.Random(8), word_counter(lexicon)
    for _ in range(3000):
        text = "".join(rng.choices("aeinrst  .,é語\U0001f600", k=rng.randrange(1, 30)))
        assert count_tokens(text, count) == len(library.encode(text)), text


def test_empty_table(spark, model):
    assert encode_texts(spark.createDataFrame([], "doc_id int, text string"), lexicon_of(model)).count() == 0


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_texts_stay_in_place_when_all_parts_are_held(spark, model, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert shuffles(encode_texts(docs, lexicon_of(model))) == 0


def test_lattices_move_nothing_but_distinct_parts(spark, model, texts):
    lexicon, docs = lexicon_of(model), spark.createDataFrame([(t,) for t in texts], "text string")
    assert shuffles(encode_parts(distinct_parts(docs, lexicon), lexicon)) == 1


def test_bytes_that_make_no_character_decode_to_marks(spark, model):
    lexicon = lexicon_of(model)
    lists = spark.createDataFrame([(0, [lexicon.byte_ids[b] for b in b" a\xc3"]), (1, None), (2, [])], "i int, ids array<int>")
    assert [r[0] for r in lists.orderBy("i").select(decode_ids(spark, F.col("ids"), lexicon)).collect()] == ["a\ufffd", None, ""]


def test_documents_decode_to_their_texts(spark, model, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "load_lexicon", lambda: lexicon_of(model))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256)).collect()
    assert sorted(queries.document_pieces(spark, str(tmp_path)).select("doc_id", "decoded_sha256").collect()) == sorted(expected)


def test_the_vocabulary_needs_no_python_workers(spark, model, capsys):
    piece_table(spark, lexicon_of(model)).explain()
    assert "LocalTableScan" in capsys.readouterr().out
