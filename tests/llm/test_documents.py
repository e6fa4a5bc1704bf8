"""Every document operator against a plain version of it, on small made-up texts with odd rows:
nulls, empty and repeated texts, ties, foreign scripts and columns whose names clash."""

import hashlib
import os
import re
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from shoplens.llm import bpe, components, exact_copies, languages, main_text, mixing, ngram_model, passages, quality, similar, toxicity
from shoplens.llm.queries import tokenizer_path
from shoplens.llm.storage import new_array_folder, read_array, saved, write_array
from shoplens.llm.suffixes import common_prefixes, suffix_array
from shoplens.llm.textarrays import find_words, hash_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, n string, row string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _sentence(rng, n):
    return " ".join(rng.choice(["the", "river", "stone", "walks", "under", "bright", "seven", "houses", "of", "Älgar", "and", "quiet"], n)) + "."


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    long = _sentence(rng, 240)
    out = [None, "", " \t\n", "one", "one", "One  two", "one two", "日本 語 の 文", long, long, long.replace(" ", "  "), long.replace("stone", "stoned", 1),
           long + " more words at the end", "x | y | z | " * 9, "go go " * 40, "<|endoftext|> is text"]
    return out + [_sentence(rng, int(n)) + "\n" + _sentence(rng, 12) for n in rng.integers(5, 60, 30)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", 0, "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()


def test_quality_counts(docs, texts, nothing):
    judged = {r.doc_id: r for r in quality.judge_documents(docs).select("row.doc_id", "n_words", "n_repeat_words", "n_dup_lines", "kept").collect()}
    for i, text in enumerate(texts):
        words = WORDS.findall(text or "")
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        assert (judged[i].n_words, judged[i].n_repeat_words) == (len(words), len(covered))
    assert judged[8].kept and not judged[0].kept and not judged[13].kept and not judged[14].kept
    assert quality.judge_documents(docs).where("kept").count() == sum(r.kept for r in judged.values())
    assert quality.judge_documents(nothing).count() == 0


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies(docs, texts, nothing, weak):
    # The weak fingerprint makes different blocks share one, so that they must be numbered.
    options = {"block_bytes": 600, "fingerprint": lambda *c: F.pmod(F.xxhash64(*c), F.lit(5))} if weak else {"block_bytes": 64}
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[_digest(text)].append((-len(text or ""), i))
    rows = exact_copies.mark_copies(docs, **options).collect()
    assert len(rows) == len(texts)
    for r in rows:
        keep = min(groups[_digest(texts[r.doc_id])])[1]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (keep, len(groups[r.text_sha256]), keep == r.doc_id, _digest(texts[r.doc_id]))
    if not weak:
        assert exact_copies.mark_copies(nothing).count() == 0
        assert exact_copies.mark_copies(docs.where("doc_id = 8").unionByName(docs.where("doc_id = 8"))).where("kept").count() == 1


def test_similar_groups(docs, texts, nothing):
    sets = []
    for text in texts:
        words = WORDS.findall((text or "").replace("O", "o"))
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    component = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = max(component[a], component[b]), min(component[a], component[b])
            component = [new if c == old else c for c in component]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(docs, width=4, percent=85).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in range(len(texts))}
    assert similar.similar_groups(nothing).count() == 0


def test_few_sets_are_compared_in_little_memory():
    values, bounds = np.tile(np.arange(20, dtype=np.uint64), 3), np.array([0, 20, 40, 60])
    tracemalloc.start()
    try:
        assert similar.link_sets(values, bounds, 85).tolist() == [0, 0, 0]
        assert tracemalloc.get_traced_memory()[1] < 1 << 20
    finally:
        tracemalloc.stop()


def test_only_texts_of_families_are_shuffled(spark, monkeypatch):
    sieved = []
    sieve = similar._sieve
    monkeypatch.setattr(similar, "_sieve", lambda rows, ids: sieved.append((sieve(rows, ids), ids)) or sieved[-1][0])
    rng = np.random.default_rng(6)
    texts = [" ".join(map(str, rng.integers(0, 10**9, 30))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, *(t + " end" for t in texts[:5])])], "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in similar.similar_groups(docs).collect()}
    assert groups == {i: i % 200 for i in range(205)}
    rows, ids = sieved[0]
    kept, needed = ({r.doc_id for r in df.select("doc_id").collect()} for df in (rows, ids))
    assert needed == {*range(5), *range(200, 205)} and needed <= kept and len(kept) < 12


def test_rounds_with_few_edges_are_stored_in_few_files(spark, monkeypatch):
    stored, saved = [], components.saved
    monkeypatch.setattr(components, "saved", lambda df: stored.append(saved(df)) or stored[-1])
    settings = {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = components.find_components(spark.range(60).selectExpr("id AS a", "id + 1 AS b"))
        assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(1, 61)}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(stored) > 2 and all(len(table.inputFiles()) == 1 for table in stored[1:])


def test_mixture(docs, texts, nothing):
    rows = mixing.mix_documents(docs).collect()
    assert len(rows) == len(texts) and all(r.taken in (0, r.size, 2 * r.size) for r in rows)
    sources = defaultdict(list)
    for r in rows:
        sources[r.source_size, r.target].append(r)
    for (size, target), members in sources.items():
        sums = {0}
        for r in members:
            sums |= {s + r.size for s in sums}
        whole = int(target // size) * size
        assert sum(r.taken for r in members) == whole + max(s for s in sums if s <= round(target) - whole)
    assert sorted(mixing.mix_documents(docs).collect()) == sorted(rows)
    assert mixing.mix_documents(nothing).count() == 0
    assert mixing.fit_budget([3, 5], [2, 1], 8) == [1, 1]


def test_tokens_match_the_library_and_decode_back(docs, texts):
    from tokenizers import Tokenizer

    path = tokenizer_path()
    library = Tokenizer.from_file(path)
    encoded = bpe.encode_documents(docs, path)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in bpe.decode_documents(encoded, path).collect()} == {i: t or "" for i, t in enumerate(texts)}


@pytest.mark.parametrize("crowd", [1, 4, passages.CROWD])
def test_repeated_passages(docs, texts, nothing, crowd):
    seen, wanted = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, s in enumerate(own) if s in seen for j in range(50)}
        wanted[i] = bytes(b for k, b in enumerate(data) if k not in gone)
        seen.update(own)
    assert {r.doc_id: bytes(r.kept_bytes) for r in passages.remove_repeats(docs, crowd=crowd).collect()} == wanted
    assert passages.remove_repeats(nothing).count() == 0


def test_repeated_and_missing_ids_keep_their_own_text(spark):
    """Only text that a smaller id holds goes, whichever rows share an id. The text is made up."""
    rng = np.random.default_rng(5)
    a, b, c = ("".join(rng.choice(list("abcdefgh "), 120)) for _ in range(3))
    rows = [(1, a), (2, a + b), (2, c + b), (2, a + b), (None, c), (None, a), (3, c), (3, None), (4, "")]
    got = passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = sorted((r.doc_id or 0, bytes(r.kept_bytes).decode()) for r in got)
    assert left == sorted([(1, a), (2, b), (2, b), (2, c + b), (0, c), (0, a), (3, ""), (3, ""), (4, "")])


def test_no_shard_gathers_a_common_passage(spark):
    rng = np.random.default_rng(7)
    own = lambda: "".join(rng.choice(list("abcdefghijklmnop "), 60))
    common = own() + own() + own()
    rows = spark.createDataFrame([(i, own() + common + own()) for i in range(2000)], "doc_id long, text string")
    rows, folder = rows.repartition(4), new_array_folder(spark, "passages")
    passages._note_pieces(rows, folder, 32, crowd=100)
    dealt = passages._deal_pieces(rows, folder, 32).groupBy("shard").agg(F.sum(F.length("docs") / 8).alias("n")).collect()
    assert max(r.n for r in dealt) < 3 * sum(r.n for r in dealt) / 32


def test_arrays_visited_in_turn_are_opened_once(spark):
    folder = new_array_folder(spark, "many")
    paths = [f"{folder}/{i}.npy" for i in range(5000)]
    for i in range(len(paths)):
        write_array(folder, str(i), np.array([i]))
    first = [read_array(path) for path in paths]
    assert all(read_array(path) is array for path, array in zip(paths, first))


def test_saved_tables_leave_no_shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: set(re.findall(r"shuffle_\d+_\d+", blocks.getAllFiles().mkString(" ")))
    before = shuffled()
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    assert sorted(map(tuple, saved(counts).collect())) == sorted((k, len(range(k, 1000, 7))) for k in range(7))
    assert shuffled() <= before


def test_suffix_order():
    rng = np.random.default_rng(0)
    for size in (1, 2, 7, 40, 200):
        text = rng.integers(0, 3, size).astype(np.uint8)
        data, order = text.tobytes(), suffix_array(text)
        assert order.tolist() == sorted(range(size), key=lambda i: data[i:])
        shared = common_prefixes(text, order)
        for a, b in zip(order, order[1:]):
            assert shared[b] == len(os.path.commonprefix([data[a:], data[b:]]))


def test_ngram_scores(docs, texts):
    model = ngram_model.learn_model(docs)
    tokens = [[*WORDS.findall((t or "").replace("O", "o")), None] for t in texts]
    rows = {r.doc_id: r for r in ngram_model.score_texts(docs, model).collect()}
    assert model.tokens == sum(map(len, tokens))
    assert all((r.n_tokens, r.n_known) == (len(tokens[i]), len(tokens[i])) for i, r in rows.items())
    assert rows[8].score > rows[8].base_score


@pytest.mark.parametrize("order", [2, 3, 4])
def test_ngram_scores_follow_the_formula(docs, texts, order):
    rows = [[None, *(t or "").encode().lower().split(), None] for t in texts]
    train = [r for i, r in enumerate(rows) if i % 3]
    runs = {order: Counter(tuple(r[max(0, i - order + 1) : i + 1]) for r in train for i in range(1, len(r)))}
    for k in range(order - 1, 0, -1):
        runs[k] = Counter(g[1:] for g in runs[k + 1] if len(g) == k + 1)
        runs[k].update({g: n for g, n in runs[k + 1].items() if len(g) <= k})
    counts, discounts, after = {}, {}, defaultdict(list)
    for k, found in runs.items():
        counts[k] = {g: n for g, n in found.items() if len(g) == k}
        n1, n2, n3, n4 = (max(1, sum(n == i for n in counts[k].values())) for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        steps = [(1, n1, n2), (2, n2, n3), (3, n3, n4)]
        discounts[k] = [0, *(min(max(i - (i + 1) * y * b / a, 0.05), i - 0.05) for i, a, b in steps)]
        for g, n in counts[k].items():
            after[g[:-1]].append(n)
    words = len({w for r in train for w in r})

    def chance(g):
        lower = chance(g[1:]) if len(g) > 1 else 1 / (words + 1)
        if g[:-1] not in after:
            return lower
        d, n = discounts[len(g)], counts[len(g)].get(g, 0)
        return (n - d[min(n, 3)] + sum(d[min(m, 3)] for m in after[g[:-1]]) * lower) / sum(after[g[:-1]])

    model = ngram_model.learn_model(docs.where("doc_id % 3 > 0"), order=order)
    for found in ngram_model.score_texts(docs, model).collect():
        r = rows[found.doc_id]
        assert found.score == pytest.approx(sum(np.log10(chance(tuple(r[max(0, i - order + 1) : i + 1]))) for i in range(1, len(r))))


def test_ngram_words_with_half_equal_hashes_stay_apart(spark):
    data = np.frombuffer("".join(f"{i:07d} " for i in range(300_000)).encode(), np.uint8)
    half = hash_words(data, find_words(data, np.array([0, len(data)]))) >> np.uint64(32)
    order = np.argsort(half)
    at = np.flatnonzero(half[order[1:]] == half[order[:-1]])[0]
    one, other, third = f"{order[at]:07d}", f"{order[at + 1]:07d}", "third"
    scores = []
    for word in (other, third):
        docs = spark.createDataFrame([(i, t) for i, t in enumerate([f"{one} a b", f"{one} a c", f"{word} d", f"b {word} d", f"c {one}"])], "doc_id long, text string")
        scores.append([r.score for r in ngram_model.score_texts(docs, ngram_model.learn_model(docs, order=2)).orderBy("doc_id").collect()])
    assert scores[0] == pytest.approx(scores[1])


def test_languages(spark, nothing):
    # Made-up texts of frequent words; every fourth is held out.
    words = {"en": "the and of to which there that with".split(), "de": "der und nicht über auch zwischen ich schön".split()}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(words[lang], 12)), lang) for i, lang in enumerate(["en", "de"] * 40)] + [(90, None, "en"), (91, "12 !", None), (92, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in languages.predict_languages(table, languages.learn_languages(table.where("doc_id % 4 > 1"))).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in rows[:80])
    assert all(found[i].lang_pred == "und" for i in (90, 91, 92))
    assert languages.learn_languages(nothing) == {}


def test_toxicity(spark):
    # Made-up texts; the rude ones hold one of two mild insults.
    rng = np.random.default_rng(2)
    rows = [(i, _sentence(rng, 20) + (f" you {rng.choice(['fool', 'twit'])}" if i % 3 == 0 else "")) for i in range(240)] + [(300, None), (301, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)] + [(5000, None)], "doc_id long, toxic int")
    graded = {r.doc_id: r for r in toxicity.grade_toxicity(table, toxicity.learn_toxicity(table, labels)).collect()}
    assert all(graded[i].toxic == (i % 3 == 0) for i in range(240)) and not graded[300].toxic and not graded[301].toxic


def test_main_text(spark):
    # Made-up pages.
    page = "<html><body><nav><a>Home</a></nav><article><h1>T &amp; U {0}</h1><p>First <b>bold</b>ly\n said.<p>Second {0}</article><div class='ad'>Buy {0}</div><footer>Us</footer>"
    rows = [(i, "u", page.format(i)) for i in range(60)] + [(100, None, None), (101, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages, main_text.train_labeller(pages)).collect()}
    assert found == {i: f"T & U {i} First boldly said. Second {i}" for i in range(60)} | {100: "", 101: ""}
