"""Token counts, token files and the word table against the tokenizer itself."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from candela.llm import simple8b, token_counts, token_files, tokenizer, word_table

# Made-up texts that are hard to split: mixed white space, cut contractions, special strings.
PARTS = ["'re", "'", "r", "ll", " ", "  ", "\n", "\xa0", " ", "word", "ing", "12", "!", "é", "漢", "😀", "<|endoftext|>", "<|end", "\x1c"]


def odd_texts():
    rng = random.Random(5)
    mixed = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 20))) for _ in range(60)]
    return [None, "", " ", "the same", "the same", "ab" * 20_000, "the cat " * 5_000, *mixed]


@pytest.fixture(scope="module")
def reference():
    return tokenizer.load(tokenizer.tokenizer_json())


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, word string, n int")


def ids_of(reference, text):
    return reference.encode(text or "", add_special_tokens=False).ids


def test_encoder_gives_the_ids_of_the_tokenizer(reference):
    encode = tokenizer.encoder(tokenizer.tokenizer_json())
    letters = [f"a{c}a 1{c}1 {c}!{c} {c}{c}  b" for c in map(chr, range(0, 0x3000, 7))]
    for text in [*odd_texts()[1:], *letters, " " * 1_500_000 + "x"]:
        assert encode(text).tolist() == ids_of(reference, text)


def test_every_prefix_is_counted_exactly(reference):
    table = token_counts._table(tokenizer.tokenizer_json())
    rng = random.Random(7)
    made_up = ["".join(rng.choices("etaoinshrdluéßÅ", k=rng.randint(1, 24))) + rng.choice(["", ",", "!?", "...", "%)"]) for _ in range(600)]
    texts = [*odd_texts(), *(" ".join(made_up[i : i + 10]) for i in range(0, 600, 10)), "x" * 59, "y" * 61 + "!"]
    for text, counts in zip(texts, token_counts.text_prefix_counts(table, texts), strict=True):
        if len(text or "") < 300:
            assert counts.tolist() == [len(ids_of(reference, (text or "")[:i])) for i in range(len(text or "") + 1)]


def test_prefix_questions(spark, docs, reference):
    counts = token_counts.prefix_token_counts(spark, F.col("text"))
    rows = docs.select("text", counts.alias("c")).select(
        "text",
        token_counts.token_count(F.col("c")).alias("all"),
        token_counts.tokens_before(F.col("c"), 5).alias("five"),
        token_counts.longest_prefix(F.col("c"), 3).alias("fits"),
    )
    for r in rows.collect():
        text = r.text or ""
        assert r["all"] == len(ids_of(reference, text))
        assert r.five == len(ids_of(reference, text[:5]))
        if len(text) < 200:
            assert r.fits == max(i for i in range(len(text) + 1) if len(ids_of(reference, text[:i])) <= 3)


def test_packing_round_trip():
    rng = np.random.default_rng(2)
    sizes = np.array([0, 1, 2, 3, 256, 61, 0, 500])
    values = rng.integers(0, 2 ** rng.integers(1, 33, sizes.sum()))
    words, per_block = simple8b.encode(values, sizes)
    assert simple8b.decode(words).tolist() == values.tolist()
    begin = per_block[:5].sum()
    assert simple8b.decode(words[begin : begin + per_block[5]]).tolist() == values[262:323].tolist()


def test_token_files_hold_all_ids_in_order(spark, docs, reference, tmp_path):
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs, path)
    read = token_files.read_token_files(spark, path)
    rows = read.select("*", token_files.unpacked_ids("words").alias("ids"), token_files.ids_crc32("words").alias("crc"))
    at = 0
    for r, text in zip(rows.orderBy("doc_id").collect(), odd_texts(), strict=True):
        wanted = [*ids_of(reference, text), token_files.END_ID]
        assert (r.start, r.n_tokens, r.ids) == (at, len(wanted), wanted)
        assert r.crc == zlib.crc32(np.array(wanted, "<u4").tobytes())
        at += len(wanted)


@pytest.mark.parametrize("common", [0, 10, 300_000])
def test_word_table_round_trip(spark, docs, reference, common):
    encoded = word_table.encode_documents(docs, common_limit=common)
    rows = encoded.select("*", word_table.decoded(spark, F.col("ids")).alias("decoded")).orderBy("doc_id").collect()
    for r, text in zip(rows, odd_texts(), strict=True):
        assert r.ids == ids_of(reference, text)
        assert r.decoded == (text or "")


def test_words_encoded_together_have_their_own_ids(reference):
    words = {w for text in odd_texts() for w in re.findall(tokenizer.PIECE, text or "")}
    found = word_table.encode_words(words, tokenizer.tokenizer_json())
    assert {w: np.frombuffer(ids, np.int32).tolist() for w, ids in found.items()} == {w: ids_of(reference, w) for w in words}


def test_texts_stay_where_they_are_while_encoded(docs, capsys):
    word_table.encode_documents(docs, common_limit=10).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_a_task_encodes_and_decodes_in_one_worker(docs, reference, capsys):
    both = word_table.encode_and_decode(docs, common_limit=10)
    both.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    for r, text in zip(both.orderBy("doc_id").collect(), odd_texts(), strict=True):
        assert (np.frombuffer(r.ids, "<u4").tolist(), r.decoded) == (ids_of(reference, text), text or "")
    word_table.round_trips(docs).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    assert word_table.round_trips(none).count() == 0
    token_files.write_token_files(none, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
    assert hashlib.sha256(b"").hexdigest() == word_table.round_trips(docs.where("doc_id = 0")).first().ids_sha256
