"""Token ids against the library itself, round trips, and languages on held-out texts made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemart.llm import language, tokens

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def odd_texts():
    rng = random.Random(5)
    spaces = [" ", "\n", "\t", " ", " ", "\x1c", "\r\n", "  "]
    long = "".join(rng.choice(["word", "it's", "Été", "12", "3.5", "!?", "漢字", "🙂"]) + rng.choice(spaces) for _ in range(30_000))
    return [None, "", " ", "<|endoftext|> is plain text", "it's we'll 'S", "é \u0000 ﻿", "a" * 3000, long,
            "x" + " " * 1500 + "y", "\n" * 1200 + " z", "x" + "\t" * 1100, " \n" * 900 + "'s"]


@pytest.mark.parametrize("text", [text for text in odd_texts() if text])
def test_split_texts_give_the_ids_of_the_library(text):
    direct = tokens.load_encodings(RANKS)[0].encode_ordinary(text)
    assert tokens.encode_text(text, RANKS).tolist() == direct
    joined = [as_one and "|" + part + "|" or part for part, as_one in tokens.split_long_text(text)]
    assert "".join(joined).replace("|", "") == text.replace("|", "")


def test_white_space_on_which_the_pattern_engine_fails_is_encoded():
    text = "x" + " " * 300_000 + "y"
    assert tokens.load_encodings(RANKS)[0].decode(tokens.encode_text(text, RANKS).tolist()) == text


def test_round_trip_of_documents(spark):
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(odd_texts())], "doc_id long, text string, token_ids int")
    rows = tokens.encode_documents(docs, RANKS).collect()
    texts = odd_texts()
    assert len(rows) == len(texts) and all(bytes(row.decoded).decode() == (texts[row.doc_id] or "") for row in rows)
    column = docs.select(tokens.token_bytes(tokens.token_ids(F.col("text"), RANKS), RANKS).alias("again"), "text").collect()
    assert all(bytes(row.again).decode() == (row.text or "") for row in column)
    assert tokens.encode_documents(docs.limit(0), RANKS).collect() == []


def sentences(spark, n):
    words = {"en": "the of and that with from have this".split(), "de": "der und nicht ein über für schön auch".split(),
             "el": "και το να είναι για με από δεν".split()}
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i in range(n) for lang in [rng.choice(sorted(words))]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_of_held_out_texts(spark):
    docs = sentences(spark, 300)
    found = language.identify_languages(docs, F.col("doc_id") % 3 != 0).join(docs, "doc_id").filter("doc_id % 3 = 0")
    assert found.filter("lang_pred = lang AND score > 0.5 AND score <= 1").count() == found.count() == 100


def test_texts_without_language_and_without_labels(spark):
    odd = spark.createDataFrame([(1000, None, "en"), (1001, "", None), (1002, "12 !?", "de"), (1003, "the " * 50_000, None)],
                                "doc_id long, text string, lang string")
    docs = sentences(spark, 60).union(odd)
    found = {row.doc_id: row.lang_pred for row in language.identify_languages(docs, F.lit(True)).collect()}
    assert [found[i] for i in range(1000, 1004)] == ["und", "und", "und", "en"]
    assert {row.doc_id for row in language.keep_known_languages(docs).collect()} == {*range(60), 1003}
    assert {row.lang for row in language.keep_known_languages(docs).filter("doc_id = 1003").collect()} == {"en"}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {row.lang_pred for row in language.identify_languages(unlabelled, F.lit(True)).collect()} == {None, "und"}
    assert language.keep_known_languages(unlabelled).count() == 61
    assert language.keep_known_languages(docs.limit(0)).collect() == []


def test_blocks_of_ngrams_equal_the_whole(monkeypatch):
    text = "Größe und Maß " * 30
    whole = np.bincount(np.concatenate(list(language.ngram_buckets(text))), minlength=language.BUCKETS)
    monkeypatch.setattr(language, "_BLOCK", 7)
    assert (np.bincount(np.concatenate(list(language.ngram_buckets(text))), minlength=language.BUCKETS) == whole).all()
