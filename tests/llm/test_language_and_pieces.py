"""Language identification and piece encoding on small made-up texts."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from cohortline.llm.language import LanguageModel, identify_languages, train_language_model
from cohortline.llm.pieces import PieceTransducer, decode_pieces, encode_pieces, read_model

SAMPLES = {"aa": "the cat and the dog sat on the mat with the hat ", "bb": "der hund und die katze sitzen auf der matte mit dem hut "}


def brute_bits(train, text, order):
    """Code length of a text by dictionaries, byte by byte."""
    counts = {}
    for t in train:
        t = b"\n" * order + t
        for i in range(order, len(t)):
            for m in range(order + 1):
                seen = counts.setdefault(t[i - m : i], {})
                seen[t[i]] = seen.get(t[i], 0) + 1
    text, bits = b"\n" * order + text, 0.0
    for i in range(order, len(text)):
        for m in range(order, -1, -1):
            seen = counts.get(text[i - m : i])
            if seen:
                whole = sum(seen.values()) + len(seen)
                bits -= np.log2(seen.get(text[i], len(seen)) / whole)
                if text[i] in seen:
                    break
        else:
            bits += 8
    return bits


def test_code_lengths_are_exact():
    train = {k: [v.encode(), v[::-1].encode()] for k, v in SAMPLES.items()}
    model = LanguageModel(train, order=3)
    texts = [b"the hund", b"", "Müll".encode(), b"zzz" * 50, b"the cat"]
    for _ in range(2):
        got = model.bits(texts)
        assert np.allclose(got, [[brute_bits(train[k], t, 3) for k in model.languages] for t in texts])


def test_languages_of_odd_rows(spark):
    train = spark.createDataFrame([(i, v * 3, k, 0) for i, (k, v) in enumerate(SAMPLES.items())] + [(9, None, "aa", 0), (10, "x", None, 0)], "doc_id long, text string, lang string, score int")
    model = train_language_model(train)
    rows = [(1, "the dog", None, 1), (2, "die katze und der hund", None, 1), (3, None, "aa", 1), (4, "123 !?", "aa", 1), (5, "", None, None), (None, "the dog", None, 1), (1, "the dog", None, 1), (6, "the " * 50000, None, 1), (7, "字", None, 1)]
    got = identify_languages(spark.createDataFrame(rows, train.schema), model).collect()
    assert [r.lang_pred for r in got] == ["aa", "bb", "und", "und", "und", "aa", "aa", "aa", got[8].lang_pred]
    assert got[8].lang_pred != "und" and all(0 <= r.score <= 1 for r in got)
    assert identify_languages(train.limit(0), model).count() == 0
    assert {r.lang_pred for r in identify_languages(train, train_language_model(train.limit(0))).collect()} == {"und"}


@pytest.fixture(scope="module")
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizer files")
    return os.path.join(folder, "piece_bpe_32k.model")


def made_up_texts():
    rng = random.Random(3)
    parts = ["the", "tion", "ing", "ß", "é", " ", "  ", "\n", "\t", "😀", "x", "123", "▁", "字", "a", "An", "er", "enough", "́", "\u0000"]
    return ["", " ", "a", "Hello  world ", " " * 70, "▁▁", "ab" * 3000] + ["".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(400)]


def test_pieces_equal_the_public_encoder(model_file):
    ours, theirs = PieceTransducer(read_model(model_file)), sentencepiece.SentencePieceProcessor(model_file=model_file)
    for text in made_up_texts():
        assert ours.encode(text) == theirs.encode(text), text
        if "▁" not in text:
            assert ours.decode(np.array(ours.encode(text), int)) == text



def test_piece_tables(spark, model_file, small):
    model = read_model(model_file)
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "n_chars")
    rows = {r.doc_id: r.text for r in docs.collect()}
    theirs = sentencepiece.SentencePieceProcessor(model_file=model_file)
    for r in decode_pieces(encode_pieces(docs, model), model).collect():
        assert r.pieces == theirs.encode(rows[r.doc_id]) and r.decoded == rows[r.doc_id]
    odd = spark.createDataFrame([(1, None, 5), (None, "a b", None), (2, "", 1), (None, "a b", None)], "doc_id long, text string, pieces int")
    assert sorted((r.doc_id or 0, r.decoded) for r in decode_pieces(encode_pieces(odd, model), model).collect()) == [(0, "a b"), (0, "a b"), (1, ""), (2, "")]
    assert sorted(map(str, encode_pieces(odd, model, decoded=True).collect())) == sorted(map(str, decode_pieces(encode_pieces(odd, model), model).collect()))
    assert encode_pieces(odd.limit(0), model).count() == 0


def test_language_with_long_texts_only_is_learned(spark):
    train = spark.createDataFrame([(i, v * (3 if k == "aa" else 3000), k) for i, (k, v) in enumerate(SAMPLES.items())], "doc_id long, text string, lang string")
    assert train_language_model(train).languages == ["aa", "bb"]
    assert train_language_model(train.union(train.selectExpr("doc_id + 9", "concat(text, 'x')", "lang")), docs_per_language=1).languages == ["aa", "bb"]
