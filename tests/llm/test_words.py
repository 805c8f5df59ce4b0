"""Spelling variants, resampling and sentence pieces against brute force and the tokenizer library."""

import collections
import hashlib
import itertools
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from candela.llm import sentence_pieces, spelling_variants, target_sampling

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def frame(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, 0, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n int, word string, key string")


# ---- spelling variants -----------------------------------------------------


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_composition_finds_every_pair_once():
    rng = random.Random(2)
    for letters in ("ab", "abcdé") * 60:
        words = sorted({"".join(rng.choice(letters) for _ in range(rng.randint(0, 6))) for _ in range(rng.randint(1, 60))})
        found = sorted(tuple(sorted(p)) for p in spelling_variants.Acceptor(words).near_pairs())
        assert found == [p for p in itertools.combinations(words, 2) if one_edit_apart(*p)]


def test_acceptor_is_minimal():
    machine = spelling_variants.Acceptor(sorted(a + b + "ing" for a in "abc" for b in "xyz"))
    assert len(machine.final) == 6  # start, second letter, i, n, g, end


def plain_variants(texts, min_length=6, min_count=5):
    words = collections.Counter(
        w.translate(ASCII_LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")
    )
    words = {w: n for w, n in words.items() if len(w) >= min_length and n >= min_count}
    near = {w: [o for o in words if one_edit_apart(w, o)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    rows = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return rows


def test_variants_equal_brute_force(spark):
    rng = random.Random(4)
    stems = ["running", "étendue", "zebras", "aaaaaa", "Straßen", "colour", "×÷letters", "abcabcabc"]
    texts = [None, "", "12 漢字 !", "short", "the same text here " * 3, "the same text here " * 3, "b" * 3000 + " " + "b" * 3001]
    texts += [texts[-1]] * 5
    for stem in stems:
        word = stem
        for times in (700, 130, 20, 5):  # each form loses, changes or gains a character
            texts.append(f" {word}, " * times)
            for _ in range(4):
                at, kind = rng.randrange(len(word)), rng.randrange(3)
                other = word[:at] + ["", "e", "x" + word[at]][kind] + word[at + 1 :]
                texts.append(f"{other}\n" * rng.choice([4, 5, 6, times // 5, times]))
            word = other
    rows = spelling_variants.spelling_variants(frame(spark, texts)).collect()
    assert rows and {tuple(r) for r in rows} == plain_variants(texts) and len(rows) == len({r.word for r in rows})
    assert {r.root for r in rows} != {r.form for r in rows} | {r.word for r in rows if not r.form}
    assert spelling_variants.spelling_variants(frame(spark, texts).limit(0)).count() == 0


# ---- resampling ------------------------------------------------------------


def plain_features(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(ASCII_LOWER))
    return [zlib.crc32(f.encode()) % 10_000 for f in words + list(map(" ".join, zip(words, words[1:])))]


def plain_resampling(docs, target, percent=25):
    s, t = (collections.Counter(f for text in texts for f in plain_features(text)) for texts in ([t for _, t in docs], target))
    scale = (s.total() + 10_000) / (t.total() + 10_000)
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * scale / (s[b] + 1))) for b in range(10_000)}
    rows = []
    for doc_id, text in docs:
        features = plain_features(text)
        weight = sum(gain[f] for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    eligible = sorted((-r[3], r[0]) for r in rows if r[1] >= 39)
    rank = {doc_id: i + 1 for i, (_, doc_id) in enumerate(eligible[: len(eligible) * percent // 100])}
    return [(*r, rank.get(r[0])) for r in rows]


def test_resampling_equals_brute_force(spark):
    rng = random.Random(9)
    lines = [" ".join(rng.choice(["Sun", "moon", "ÉTÉ", "étÉ", "x-ray", "3D", "漢字", "a"]) for _ in range(rng.randint(0, 12))) for _ in range(40)]
    texts = [None, "", "\n\n", " - \n!\n", "one", "one\ntwo", "one\n--\ntwo\r\nthree", "word " * 30_000, *[lines[0] + "\nsun sun"] * 30]
    texts += ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 9))) for _ in range(120)]
    target = ["sun and moon\nsun moon sun", None, "", "été"]
    docs = frame(spark, texts)
    aim = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    rows = target_sampling.resample(docs, aim).orderBy("doc_id").collect()
    assert list(map(tuple, rows)) == plain_resampling(list(enumerate(texts)), target)
    assert target_sampling.resample(docs.limit(0), aim).count() == 0
    assert target_sampling.resample(docs, aim.limit(0)).where("rank IS NOT NULL").count() > 0


def test_resampling_keeps_repeated_rows(spark):
    text = "the same words again and again " * 9
    docs = spark.createDataFrame([(1, text), (1, text), (1, "other"), (None, text), (None, None)], "doc_id int, text string")
    rows = target_sampling.resample(docs, docs.select("text"), percent=50).collect()
    assert sorted((r.doc_id or 0, r.n_features) for r in rows) == [(0, 0), (0, 107), (1, 1), (1, 107), (1, 107)]
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1]


# ---- sentence pieces -------------------------------------------------------

PARTS = [" ", "  ", "▁", "a", "the", "é", "漢", "😀", "\n", "ing", ".", "\xa0", "　", "<s>", "<0x41>"]


def test_spans_equal_those_of_the_library():
    encode = sentence_pieces.encoder(sentence_pieces._model(None))
    rng = random.Random(1)
    sizes = [*rng.choices(range(30), k=800), *rng.choices(range(300, 3000), k=50)]
    for text in ["", " ", "a" * 5000, "a" + " " * 1000 + "b", *("".join(rng.choices(PARTS, k=size)) for size in sizes)]:
        wanted = [(p.id, p.begin, p.end) for p in encode.library.encode(text, return_type="proto").pieces]
        assert list(zip(*(part.tolist() for part in encode(text)))) == wanted


def test_the_library_sees_each_word_once():
    encode = sentence_pieces.PieceEncoder(sentence_pieces._model(None))
    whole, seen = encode._inner, []

    class Library:
        def encode(self, words, **options):
            seen.extend(words)
            return whole.encode(words, **options)

    encode._inner = Library()
    texts = ["the cat and the cat", "", "and the dog"]
    for text, (ids, _, _) in zip(texts, encode.of_texts(texts), strict=True):
        assert ids.tolist() == encode.library.encode(text)
    assert sorted(seen) == [" and", " cat", " dog", " the"]


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf", "identity"])
@pytest.mark.parametrize("drop", [True, False])
def test_character_maps_rewrite_like_the_library(rule, drop):
    from sentencepiece import SentencePieceNormalizer

    library = SentencePieceNormalizer(rule_name=rule, remove_extra_whitespaces=drop, escape_whitespaces=True, add_dummy_prefix=True)
    settings = sentence_pieces.normalizer_settings(library.serialized_model_proto())
    normalize = sentence_pieces.Normalizer({**settings, "dummy_prefix": 1, "drop_extra_spaces": int(drop)})
    rng = random.Random(3)
    for _ in range(500):
        text = "".join(rng.choices(["ﾞ", "ｶ", "ﬁ", "é", "①", "A", "ß", "¨", "​", "㌀", "\t", *PARTS[:12]], k=rng.randint(0, 20)))
        new, source = normalize(text)
        wanted = library.normalize(text, with_offsets=True)
        assert new.replace(" ", "▁") == wanted[0]
        assert not new or source.tolist() == wanted[1]


def test_pieces_of_a_table(spark):
    texts = [None, "", "the same", "the same", "漢字 and 😀", "long text " * 20_000]
    library = sentence_pieces.encoder(sentence_pieces._model(None)).library
    rows = sentence_pieces.piece_round_trips(frame(spark, texts)).orderBy("doc_id").collect()
    for r, text in zip(rows, texts, strict=True):
        ids = library.encode(text or "")
        assert r.n_tokens == len(ids) and r.covered_bytes == len((text or "").encode())
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert sentence_pieces.piece_round_trips(frame(spark, texts).limit(0)).count() == 0
    spans = frame(spark, texts).select("text", sentence_pieces.encoded(spark, F.col("text")).alias("p")).where("doc_id = 4").first()
    cut = [spans.text.encode()[a:b] for a, b in zip(spans.p.begins, spans.p.ends)]
    assert b"".join(cut) == spans.text.encode() and b" and" in cut
