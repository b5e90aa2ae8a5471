"""Training-data operators against brute force, exact round trips and held-out labels, on rows made up here."""

import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnwatch.llm import (bpe, exact_dedup, html_text, huffman, mixing, ngram_join, personal_data, quality, repeated_passages,
                            token_files, vector_search)
from churnwatch.llm.components import components
from churnwatch.llm.text_arrays import slices

RNG = np.random.default_rng(5)
WORDS = ["one", "Two", "trois", "vier,", "fünf.", "seis", "siete", "8"]
PROSE = [" ".join(RNG.choice(WORDS, n)) for n in (5, 40, 41, 300, 900)]
NEAR = PROSE[3].replace("one", "uno", 1)
TEXTS = [None, "", " \t\n", "a", "it's  we'll\n\n x", "日本 😀 1234", "x" * 3000, *PROSE, PROSE[1], PROSE[1].replace(" ", "\n "), NEAR, PROSE[4] + " end"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "a" if i % 3 else None, i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, _copies int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def rows(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select(*columns).collect()}


def test_bpe_round_trip_and_library(docs, empty):
    import tiktoken

    ranks = bpe.read_ranks(open(bpe.rank_file(), "rb").read())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    tokens = bpe.encode(docs, bpe.rank_file())
    found = rows(tokens, "doc_id", "token_ids")
    assert {i: (library.encode_ordinary(t or ""),) for i, t in enumerate(TEXTS)} == found
    assert rows(bpe.decode(tokens, bpe.rank_file()), "doc_id", "decoded") == {i: (bytearray((t or "").encode()),) for i, t in enumerate(TEXTS)}
    assert bpe.encode(empty, bpe.rank_file()).count() == 0


def test_token_files_read_back(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(token_files.tokenizer_file())
    for name, table, texts in (("some", docs, TEXTS), ("none", empty, [])):
        token_files.write_token_files(table, token_files.tokenizer_file(), str(tmp_path / name), end_id=2)
        expected, start = {}, 0
        for i, t in enumerate(texts):
            ids = [*library.encode(t or "", add_special_tokens=False).ids, 2]
            expected[i] = (start, len(ids), bytearray(np.array(ids, "<u4").tobytes()))
            start += len(ids)
        assert rows(token_files.read_token_files(spark, str(tmp_path / name)), "doc_id", "start", "n_tokens", "ids") == expected


def test_huffman_lengths_are_limited_and_complete():
    counts = np.array([2 ** min(i, 60) for i in range(40)] + [0])
    lengths = huffman.code_lengths(counts, 16)
    assert lengths.max() <= 16 and lengths[-1] == 0
    assert sum(2.0 ** -int(n) for n in lengths[:-1]) == 1


@pytest.mark.parametrize("mark", [exact_dedup.block_mark, lambda b, seed: F.lit(1).cast("long") if seed == 0 else F.xxhash64(b)])
def test_exact_copies(docs, empty, mark):
    groups = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    expected = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    found = exact_dedup.exact_duplicates(docs, block_bytes=16, mark=mark)
    assert rows(found, "doc_id", "keep_id", "group_size", "kept") == expected
    assert exact_dedup.exact_duplicates(empty).count() == 0


@pytest.mark.parametrize("size,threshold", [(4, 85), (2, 60)])
def test_similar_sets(docs, empty, size, threshold):
    sets = []
    for t in TEXTS:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    expected = {i: (len(s), min(j for j, g in enumerate(group) if g == group[i])) for i, s in enumerate(sets)}
    assert rows(ngram_join.similar_documents(docs, size=size, threshold=threshold), "doc_id", "n_shingles", "component_id") == expected
    assert ngram_join.similar_documents(empty).count() == 0


@pytest.mark.parametrize("rounds,pairs", [(5, 8), (1, 0), (2, 10 ** 6)])
def test_similar_texts_with_a_crowded_key(spark, rounds, pairs, monkeypatch):
    """Families of near copies and many other texts that all begin alike: every round has sets of one key to tell apart."""
    monkeypatch.setattr(ngram_join, "LEADER_ROUNDS", rounds)
    monkeypatch.setattr(ngram_join, "PAIRS_PER_ROW", pairs)
    rng = np.random.default_rng(2)
    new = lambda n: [f"w{i}" for i in rng.integers(0, 10 ** 6, n)]
    start, texts = new(12), []
    for n in range(120):
        text = start + new(int(rng.integers(3, 40)))
        texts.append(text)
        for _ in range(n % 4):  # each copy changes a word of the one before, so that the first and the last may not be linked
            text = list(text)
            text[int(rng.integers(0, len(text)))] = new(1)[0]
            texts.append(text)
    sets = [{tuple(t[i:i + 4]) for i in range(len(t) - 3)} for t in texts]
    group = list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    assert len(set(group)) < len(group) and rows(ngram_join.similar_documents(table), "doc_id", "component_id") == {i: (g,) for i, g in enumerate(group)}


def test_variants_of_one_text_are_not_compared_pair_by_pair(spark, monkeypatch):
    """Each variant is linked with the original, and with some of the others: the original is enough to join them."""
    monkeypatch.setattr(ngram_join, "LEADER_ROUNDS", 1)
    compare, compared = ngram_join._linked, []
    monkeypatch.setattr(ngram_join, "_linked", lambda close, *rest: compared.append(close.count()) or compare(close, *rest))
    rng, original = np.random.default_rng(4), [f"w{i}" for i in range(200)]
    texts = [original]
    for i in range(300):
        text = list(original)
        for place in rng.choice(200, 1 + i % 3, replace=False):
            text[place] = f"v{i}x{place}"
        texts.append(text)
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    assert set(rows(ngram_join.similar_documents(table), "doc_id", "component_id").values()) == {(0,)}
    assert sum(compared) <= 2 * len(texts)


def test_only_crowded_keys_get_sketches(spark):
    """A sketch with every key of a set would be most of what is shuffled."""
    keys = spark.createDataFrame([(1, 5, 5, False), (1, 6, 6, False), (2, 5, 5, True), (2, 6, 6, True), (2, 7, 6, True)],
                                 "gram long, id long, component long, crowded boolean")
    sets = spark.createDataFrame([(i, 100, [i, i]) for i in (5, 6, 7)], "id long, n long, sketch array<long>")
    sent = {(r.gram, r.id): r.s for r in ngram_join._members(keys, sets).collect()}
    assert sent == {(1, 5): None, (1, 6): None, (2, 5): [5, 5], (2, 6): [6, 6], (2, 7): [7, 7]}
    pairs = {(r.a, r.b) for r in ngram_join._all_pairs(keys, sets, 85).collect()}
    assert pairs == {(5, 6), (5, 7)}  # 6 and 7 are in one component already


def test_sets_without_a_close_pair_stay_where_they_are(spark):
    texts = [f"a{i} b{i} c{i} d{i} e{i}" for i in range(25000)]
    ids = np.concatenate([ngram_join._set_ids(*ngram_join.ngram_sets(data, bounds, 4)) for _, _, data, bounds in slices(pa.array(texts))]).tolist()
    docs, close = spark.createDataFrame(list(enumerate(texts)), "key long, text string"), spark.createDataFrame([(i,) for i in ids[:5000]], "id long")
    sent = {r.id for r in ngram_join._full_sets(docs, close, 4).select("id").collect()}
    assert sent >= set(ids[:5000]) and len(sent) <= 5000 + 20000 // 50


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30)], "a long, b long")
    assert rows(components(links), "node", "component") == {**{i: (0,) for i in range(21)}, 30: (30,), 40: (30,)}


def test_repeated_passages(docs, empty):
    length, seen = 60, {}
    raw = [(t or "").encode() for t in TEXTS]
    for b in raw:
        for i in range(len(b) - length + 1):
            seen[b[i:i + length]] = seen.get(b[i:i + length], 0) + 1
    expected = {}
    for k, b in enumerate(raw):
        gone = {j for i in range(len(b) - length + 1) if seen[b[i:i + length]] > 1 for j in range(i, i + length)}
        expected[k] = (len(b), len(gone), bytearray(x for i, x in enumerate(b) if i not in gone))
    assert rows(repeated_passages.remove_repeats(docs, length=length), "doc_id", "n_bytes", "n_removed", "kept") == expected
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_passages_shorter_than_the_length_stay(spark):
    """Texts share anchors, but no string of the full length."""
    letters = np.random.default_rng(5).integers(97, 123, (40, 60), np.uint8)
    letters[:, 20:38] = letters[0, 20:38]
    docs = spark.createDataFrame([(i, bytes(t).decode()) for i, t in enumerate(letters)], "doc_id long, text string")
    left = rows(repeated_passages.remove_repeats(docs, length=24), "doc_id", "n_removed", "kept")
    assert left == {i: (0, bytearray(bytes(t))) for i, t in enumerate(letters)}


@pytest.mark.parametrize("lookup", [1 << 20, 0])
def test_a_passage_of_many_texts_does_not_fill_one_task(spark, monkeypatch, lookup):
    monkeypatch.setattr(repeated_passages, "LOOKUP", lookup, raising=False)
    letters = np.random.default_rng(6).integers(97, 123, (3000, 90), np.uint8)
    letters[:, 25:65] = letters[0, 25:65]
    raw, length = [bytes(t) for t in letters], 24
    seen = Counter(b[i:i + length] for b in raw for i in range(len(b) - length + 1))
    expected = {}
    for k, b in enumerate(raw):
        gone = {j for i in range(len(b) - length + 1) if seen[b[i:i + length]] > 1 for j in range(i, i + length)}
        expected[k] = (len(gone), bytearray(x for i, x in enumerate(b) if i not in gone))
    compare = repeated_passages._repeated_windows

    def watched(length):
        def run(batches):
            stretches = Counter()

            def passed():
                for batch in batches:
                    stretches.update(batch.column("anchor").to_pylist())
                    assert max(stretches.values(), default=0) <= 1000
                    yield batch

            yield from compare(length)(passed())

        return run

    monkeypatch.setattr(repeated_passages, "_repeated_windows", watched)
    docs = spark.createDataFrame([(i, b.decode()) for i, b in enumerate(raw)], "doc_id long, text string")
    assert rows(repeated_passages.remove_repeats(docs, length=length), "doc_id", "n_removed", "kept") == expected


def test_nearest_vectors(spark):
    v = RNG.integers(-50, 50, (300, 6))
    v[100:140] = v[0]
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)] + [(900, None), (901, [None] * 6)], "vec_id long, vector array<long>")
    found = {(r[0], r[1]): (r[2], r[3]) for r in vector_search.top_k(table, F.col("vec_id") % 50 == 0, 5).collect()}
    expected = {}
    for q in range(0, 300, 50):
        order = sorted((-int(v[q] @ v[i]), i) for i in range(300) if i != q)[:5]
        expected |= {(q, r + 1): (i, -s) for r, (s, i) in enumerate(order)}
    assert found == expected
    assert vector_search.top_k(table.limit(0), F.lit(True), 5).count() == 0


def test_mix_counts(docs, empty):
    found = mixing.mix_counts(docs).collect()
    assert sum({r["source"]: r["target"] for r in found}.values()) == pytest.approx(1.5 * sum(r["size"] for r in found))
    assert all(r["target"] <= 2 * r["source_size"] and r["copies"] <= 2 for r in found)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in found)
    assert mixing.mix(empty).count() == mixing.mix_counts(empty).count() == 0


CLASHING = ["_copies", "_copy", "_rate", "_of", "_row", "_score", "_draw", "copies", "rate", "of", "row", "score", "draw", "document", "size", "key"]


def test_columns_keep_their_values_whatever_their_names(spark, tmp_path):
    import corpus_pipeline

    texts = [" ".join(f"w{i}x{j}" for j in range(20 + i)) for i in range(12)]
    table = spark.createDataFrame([(i, t, "ab"[i % 2], *(f"{c}{i}" for c in CLASHING)) for i, t in enumerate(texts)],
                                  ", ".join(["doc_id long", "text string", "source string", *(f"{c} string" for c in CLASHING)]))
    spark.createDataFrame([(i, 1) for i in range(8)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    for job in [mixing.mix, *(lambda docs, stage=stage: stage(spark, docs, str(tmp_path)) for _, stage in corpus_pipeline.STAGES)]:
        out = job(table).collect()
        assert out and all(r[c] == f"{c}{r.doc_id}" for r in out for c in CLASHING)


def test_mix_without_keys_meets_its_targets(spark):
    table = spark.createDataFrame([(i if i % 3 else None, f"w{i} " * 10, "a") for i in range(3000)], "doc_id long, text string, source string")
    found = mixing.mix_counts(table).agg(F.sum(F.col("size") * F.col("copies")), F.max("target")).first()
    assert abs(found[0] / found[1] - 1) < 0.03 and mixing.mix(table).count() * 10 == found[0]


def test_personal_data(spark, empty):
    # Invented details: reserved names and numbers, and a card number that is published for tests.
    text = "é a@b.example, 10.0.0.1 999.1.1.1; 4111 1111 1111 1111 +1 (555) 010-2030; call 555-201-7788 after six"
    found = personal_data.find_personal_data(spark.createDataFrame([(text,), (None,), ("",)], "text string")).collect()
    spans = [(s["kind"], text[s["start"]:s["end"]], s["pattern"]) for s in found[0]["personal_data"]]
    assert spans == [("email", "a@b.example", True), ("ip", "10.0.0.1", True), ("card", "4111 1111 1111 1111", True),
                     ("phone", "+1 (555) 010-2030", True), ("phone", "555-201-7788", False)]
    assert [r["personal_data"] for r in found[1:]] == [[], []]
    assert personal_data.find_personal_data(empty).count() == 0


def test_quality_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 0
    learnt = [r for r in labels.select("doc_id", "quality").collect()]
    known = spark.createDataFrame([r for r in learnt if not held(r[0])], "doc_id long, quality int")
    score = rows(quality.score_quality(docs, quality.fit_quality(docs, known)), "doc_id", "quality_score")
    right = [(score[i][0] >= 0.3) == bool(y) for i, y in learnt if held(i)]
    assert np.mean(right) >= 0.95
    assert quality.score_quality(spark.createDataFrame([(None,), ("",)], "text string"), quality.fit_quality(docs, known.limit(0))).first()[1] == 0.5


def test_page_text(spark):
    page = """<body><nav><a href=1>Home</a></nav><div class="ad">Buy now, it is cheap.</div><article><h1>A &amp; B</h1><p>First
    line<br>goes <b>on.<p>Second.</article><script>var a = "<p>no</p>";</script><footer>Imprint</footer></body>"""
    found = html_text.extract_text(spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string"))
    assert rows(found, "page_id", "text") == {1: ("A & B\nFirst line goes on.\nSecond.",), 2: ("",), 3: ("",)}


@pytest.mark.parametrize("page", [
    '<body><article><p>First one.</p><svg class="icon" data-x="a>b"/><p>Second one.</p></article></body>',
    "<html><head><meta charset=utf-8><title>Name</title><style>p {}</style><body><article><p>First one.</p><p>Second one.</p></article></body>",
    "<head><title>Name</title><article><p>First one.</p><p>Second one.</p></article>",
    "<body><article><p><svg-icon name=a></svg-icon>First one.</p><title-bar></title-bar><p>Second one.</p></article></body>",
    '<body><article><p>First one.</p><svg viewBox="0 0 1 1"><text>no</text></svg><script src="a"/>no</script><p>Second one.</p></article></body>'])
def test_hidden_elements_end_where_they_should(page):
    assert html_text.main_text(page, *html_text.train()) == "First one.\nSecond one."


LONG = "The council met on Tuesday evening and spoke for three hours about the new bridge, which has cost far more than planned."


@pytest.mark.parametrize("page, text", [  # made-up pages in layouts that the model wasn't trained on
    (f'<div class="story-body"><p>{LONG}</p><p>Fine.</p></div><div class="reader-comments"><p>I think {LONG}</p><p>No.</p></div>', f"{LONG}\nFine."),
    (f'<article><p>{LONG}</p><div class="subscribe-box"><p>Our best stories, each morning.</p></div><p>End.</p></article>', f"{LONG}\nEnd."),
    (f'<article><p>{LONG}</p><button class=more>Read more of this</button><p>End.</p></article>', f"{LONG}\nEnd."),
    (f'<article><p>{LONG}</p><p><a href="x">The full report can be read here</a></p></article>', f"{LONG}\nThe full report can be read here"),
    (f'<div id="wrap"><h1>Big</h1><p>{LONG}</p></div><div id="respond"><h3>Leave a reply</h3><p>{LONG}</p></div>', f"Big\n{LONG}"),
    ("<article><table><tr><td>a<td>b<tr><td>c</table></article>", "a\nb\nc")])
def test_page_text_in_other_layouts(page, text):
    assert html_text.main_text(f"<body>{page}</body>", *html_text.train()) == text


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<ul><li></div>", '<a x="', "<script ", "<!", "<svg x>", "<", "<li></li><div>"])
def test_broken_pages_take_no_longer_than_others(piece):
    """A megabyte of tags that never end or are never closed; with time that grows with its square, it would take hours."""
    model, begin = html_text.train(), time.monotonic()
    html_text.main_text(piece * (1_000_000 // len(piece)), *model)
    assert time.monotonic() - begin < 30


def test_pipeline_stages(spark, docs, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([(i, int(i % 2)) for i in range(8)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    clash = docs.union(docs.limit(3)).union(spark.createDataFrame([(None, "null key", None, None)], docs.schema))
    for name, stage in corpus_pipeline.STAGES:
        for table in (clash, docs.limit(0)):
            out = stage(spark, table, str(tmp_path))
            out.count()
            assert out.columns[:4] == docs.columns, name


def test_pipeline_keeps_different_texts_without_an_id_of_their_own(spark):
    import corpus_pipeline

    texts = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(60)]
    near = texts[0] + " end"
    given = [(None if i % 3 else 7, t) for i, t in enumerate(texts)] + [(None, texts[0]), (3, texts[1]), (None, near), (None, None), (None, "")]
    table = spark.createDataFrame([(i, t, "a", None) for i, t in given], "doc_id long, text string, source string, _copies int").repartition(3)
    left = lambda df: sorted(((r.doc_id, r.text or "") for r in df.collect()), key=str)
    once = corpus_pipeline.keep_one_copy(spark, table, "")
    expected = [(3 if i == 1 else None if i % 3 else 7, t) for i, t in enumerate(texts)]
    assert left(once) == sorted([*expected, (None, near), (None, "")], key=str)
    similar = corpus_pipeline.keep_one_similar(spark, once, "")
    assert left(similar) == sorted([*expected, (None, "")], key=str)
    mixed = {r.text: r["count"] for r in corpus_pipeline.mix_sources(spark, similar, "").groupBy("text").count().collect()}
    assert set(mixed.values()) == {1, 2}  # one and a half times the words: some texts twice, whatever their id
    assert {mixed[t] for i, t in expected if i is None} == {1, 2}
