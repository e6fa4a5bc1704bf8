"""Vector codes, the filter audit and ranked tokens against plain versions of them, on small
made-up rows: nulls, ties, repeated and empty texts, and columns whose names clash."""

import base64
import hashlib
import os
import random
import re
from itertools import permutations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from shoplens.llm import filter_audit, queries, token_transducer, vector_codes

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(0, 0.2, 8).astype(np.float32)], int(i % 3) if i % 7 else None, "x") for i in range(330)]
    rows += [(400 + i, rows[0][1], 1, "x") for i in range(90)]
    odd = [(900, None, 1, "x"), (901, [None] + [0.0] * 7, 1, "x"), (902, [NAN] + [0.0] * 7, 1, "x"), (903, [-INF] + [0.0] * 7, 1, "x"), (904, [], 1, "x"), (905, [0.5] * 4, 1, "x")]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, code string"), rows


def _plain_codes(rows, parts=4, rounds=4):
    whole = np.floor(np.array([r[1] for r in sorted(rows)], np.float64) * 1024).astype(np.int64)
    books, codes, error = [], [], 0
    for part in np.split(whole, parts, axis=1):
        book = part[:256].copy()
        for _ in range(rounds):
            nearest = ((part[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
            for k in set(nearest):
                book[k] = part[nearest == k].sum(axis=0) // (nearest == k).sum()
        distance = ((part[:, None] - book) ** 2).sum(axis=2)
        books.append(book)
        codes.append(distance.argmin(axis=1))
        error = error + distance.min(axis=1)
    return np.array(books), np.array(codes).T, error


def test_vector_codes_equal_plain_clustering(vectors):
    table, rows = vectors
    codec = vector_codes.learn_codec(table)
    books, codes, error = _plain_codes(rows)
    assert (codec.codebooks == books).all()
    got = sorted((r.vec_id, list(r.code), r.error, r.label) for r in vector_codes.encode_vectors(table, codec).collect())
    assert got == [(r[0], c.tolist(), e, r[2]) for r, c, e in zip(sorted(rows), codes, error)]
    back = vector_codes.decode_vectors(vector_codes.encode_vectors(table, codec), codec).where("vec_id = 3").first()
    assert back.vector == [x / 1024 for part, k in enumerate(codes[3]) for x in books[part][k].tolist()]


def test_very_large_components_do_not_overflow(spark):
    rows = [(0, [3e38, 0.0, -3e38, 1.0]), (1, [1e5, 5.0, 2.0, 1.0]), (2, [1e5, 5.0, 2.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("label", F.lit("a"))
    codec = vector_codes.learn_codec(table, entries=2)
    found = {r.vec_id: (bytes(r.code), r.error) for r in vector_codes.encode_vectors(table, codec).collect()}
    assert found == {0: (b"\0\0\0\0", 0), 1: (b"\1\1\1\0", 0), 2: (b"\1\1\1\0", 0)}


def test_no_usable_vector_gives_no_codes(vectors):
    table, _ = vectors
    nothing = table.where("vec_id between 900 and 904")
    assert vector_codes.learn_codec(nothing) is None
    assert vector_codes.encode_vectors(nothing, None).count() == 0


def test_vectors_must_divide_into_parts(spark):
    table = spark.createDataFrame([(1, [1.0] * 6)], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.learn_codec(table)


@pytest.fixture(scope="module")
def audited(spark):
    rng = random.Random(8)
    words = ["stone", "River", "of", "LOUD", "$5", "älg", "walks", "under", *(f"word{i}" for i in range(150))]
    texts = [None, "", " \n", "one", "one"] + [" ".join(rng.choices(words[: rng.choice([3, 7, 158])], k=rng.choice([5, 199, 200, 260]))) for _ in range(60)]
    texts += [texts[20]] * 25 + [texts[40]] * 5
    docs = [(i, t, rng.choice(["en", "de", "", None]), "x", 0) for i, t in enumerate(texts)]
    rng.shuffle(docs)
    docs += [(None, texts[20], "en", "x", 0), (None, "", "en", "x", 0), docs[0]]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None]), "x") for i in range(0, 90, 2)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, lang string, part string, quality int"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int, text string"), docs, labels,
    )


def test_filter_audit_equals_running_every_order(audited):
    docs, labels, rows, marks = audited
    marks, judged = {m[0]: m for m in marks}, []
    for i, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = i is not None and any(j is not None and j < i and (t or "") == text for j, t, *_ in rows)
        tests = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), re.search(r"[#$%&*|]", text), copy]
        mark = marks.get(i, (i, 0, 0))
        judged.append((lang or "", {f for f, failed in zip("ABCDE", tests) if failed}, mark[1] == 1, mark[2] == 1))
    expected, shapley = {}, {}
    for order in map("".join, permutations("ABCDE")):
        left = judged
        for step, f in enumerate(order, 1):
            for part in {r[0] for r in judged}:
                here, gone = [r for r in judged if r[0] == part], [r for r in left if r[0] == part and f in r[1]]
                expected[part, order, step] = (
                    sum(r[0] == part for r in left) - len(gone), len(gone), sum(f in r[1] for r in here) - len(gone),
                    sum(r[1] == {f} for r in here), sum(r[2] for r in gone), sum(r[3] for r in gone),
                )
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
            left = [r for r in left if f not in r[1]]
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(docs, labels).collect()}
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
    assert filter_audit.audit_filters(docs, labels.limit(0)).agg(F.sum("good_lost")).first()[0] == 0


def test_packed_fields_hold_counts_of_any_size():
    most = 2**63 - 1
    counts = filter_audit.unpack(most * filter_audit.packed_outcomes(0b00101))
    assert set(counts.ravel().tolist()) == {0, most} and (counts == most).sum() == 120


def _library(path):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    return ranks, tiktoken.Encoding("own", pat_str=token_transducer.WORDS.pattern, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_transducer_gives_the_librarys_tokens(name):
    ranks, library = _library(os.path.join(os.environ["TOKENIZER_DIR"], name))
    table = token_transducer.Ranks(ranks)
    machine, rng = token_transducer.Transducer(table), random.Random(3)
    pools = ["aeiou st", "aaab", "abcdefghijklmnopqrstuvwxyz", "éàüßñ日本語漢", "0123456789", "-=_*#/.", "\n\t \r　", "😀👍🏽"]
    tokens = list(ranks)
    for k in range(6000):
        text = "".join(rng.choices(pools[k % 8], k=rng.randint(1, 40))) if k % 2 else b"".join(rng.choices(tokens, k=4)).decode("utf-8", "replace")
        found = [i for word in token_transducer.WORDS.findall(text) for i in machine.encode(word.encode())]
        assert found == library.encode_ordinary(text)
        stream = token_transducer.Utf8Stream(table.content)
        assert "".join(stream.feed([i]) for i in found) + stream.close() == text


def test_transducer_forgets_states_without_changing_tokens(monkeypatch):
    ranks, library = _library(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    monkeypatch.setattr(token_transducer, "MOST_STATES", 20)
    machine, rng = token_transducer.Transducer(token_transducer.Ranks(ranks)), random.Random(4)
    word = "".join(rng.choices("abcdefghij", k=3000))
    assert machine.encode(word.encode()) == library.encode_ordinary(word)
    assert len(machine.states) <= 22


def test_words_with_a_common_end_share_states():
    ranks, library = _library(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    machine, rng = token_transducer.Transducer(token_transducer.Ranks(ranks)), random.Random(5)
    # Made-up words of syllables, nearly all of them met once.
    words = ["".join(rng.choices(["ver", "schung", "tion", "ment", "ei", "lo", "and", "ro"], k=6)) for _ in range(5000)]
    for word in words:
        assert machine.encode(word.encode()) == library.encode_ordinary(word)
    assert len(machine.states) < 2500


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_new_short_words_are_read_side_by_side_and_build_no_states(monkeypatch, name):
    ranks, library = _library(os.path.join(os.environ["TOKENIZER_DIR"], name))
    monkeypatch.setattr(token_transducer, "_PAIR_BITS", 6)  # so that pairs push each other out
    monkeypatch.setattr(token_transducer, "_SIDE_BY_SIDE", 1000)
    machine, rng = token_transducer.Transducer(token_transducer.Ranks(ranks)), random.Random(6)
    # Made-up words: syllables, repeated letters, other scripts, and tokens cut anywhere.
    pools = [["ver", "schung", "tion", "ment", "ei", " lo", "and"], list("aab"), list("éßñ日本語漢😀"), [t.decode("latin-1") for t in ranks]]
    words = ["".join(rng.choices(pools[k % 4], k=rng.randint(1, 7))) for k in range(8000)]
    words = [w for w in words if token_transducer.WORDS.fullmatch(w) and len(w.encode()) <= token_transducer.SHORT_WORD]
    found = machine.encode_all([w.encode() for w in words])
    assert len(words) > 4000 and len(machine.states) == 1
    assert [np.frombuffer(tokens, "<u4").tolist() for tokens in found] == [library.encode_ordinary(w) for w in words]
    long = "ab" * token_transducer.SHORT_WORD
    assert [len(tokens) for tokens in machine.encode_all([b"", long.encode()])] == [0, 4 * len(library.encode_ordinary(long))]


def test_stream_decoding_waits_for_whole_characters():
    stream = token_transducer.Utf8Stream({1: b"a\xe6", 2: b"\x97", 3: b"\xa5b", 4: b"\xff"})
    assert [stream.feed([1]), stream.feed([2]), stream.feed([3]), stream.feed([4, 9]), stream.feed([1]), stream.close()] == ["a", "", "日b", "�", "a", "�"]


def test_ranked_tokens_of_a_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)
    library = _library(path)[1]
    texts = [None, "", "  two  spaces ", "naïve 日本語 👍🏽 don't", "naïve 日本語 👍🏽 don't", "<|endoftext|>", "x" * 70_000, "word " * 30_000]
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(texts)], "doc_id long, text string, tokens string, ids string")
    encoded = token_transducer.encode_ranked(docs, path)
    found = {r.doc_id: np.frombuffer(r.tokens, "<u4").tolist() for r in encoded.collect()}
    assert found == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in token_transducer.decode_ranked(encoded, path).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert token_transducer.decode_ranked(token_transducer.encode_ranked(docs.limit(0), path), path).count() == 0


def test_queries_return_digests_of_whole_results(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)
    spark.createDataFrame([(1, "Two words"), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in queries.ranked_document_tokens(spark, str(tmp_path)).collect()}
    ids = _library(path)[1].encode_ordinary("Two words")
    assert tuple(rows[1])[1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(b"Two words").hexdigest())
    assert tuple(rows[2])[1:] == (0, *2 * [hashlib.sha256(b"").hexdigest()])
    vectors = [(i, [i / 7, 0.1, 0.2, i / 3], None if i < 2 else 1) for i in range(5)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    codes = queries.vector_code_table(spark, str(tmp_path)).orderBy("vec_id").collect()
    assert [r.code for r in codes] == ["00000000", "01000001", "02000002", "03000003", "04000004"]
    numbers = [int(np.floor(v[1][part] * 1024)) for part in range(4) for v in vectors]
    assert codes[0].codebooks_sha256 == hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()
    assert {r.error for r in codes} == {r.label_error for r in codes} == {0}
