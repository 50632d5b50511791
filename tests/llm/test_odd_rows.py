"""Every corpus operator and pipeline stage on null, empty, long, repeated and missing rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import arrays, chat, decontamination, language, near_duplicates, neighbours, repeated_text, token_files, toxicity, url_filter, word_table
from tessera.llm.words import TextEncoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tag string, `row` int, node int, ranges int, bucket int"
PASSAGE = " ".join(f"word{i}" for i in range(40))  # invented


def _documents():
    rng = random.Random(4)

    def text(n):
        return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 8))) for _ in range(n))

    long = text(30_000)
    texts = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one"), (6, long), (7, long), (None, text(50)), (None, None), (8, text(60) + " " + PASSAGE), (8, text(60) + " " + PASSAGE)]
    texts += [(20 + i, text(40)) for i in range(8)]
    same = text(60)
    return [(i, t, None if i == 4 else "xx", None, None, "t", 1, 2, 3, 4) for i, t in [*texts, (40, same), (41, same + " end"), (42, same), (42, same)]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_documents(), SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(20, 1, 1), (21, 1, 0), (21, 1, 0), (None, 1, 1), (22, 0, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None), (3, "short")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_near_duplicates(docs):
    rows = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(rows) == len(_documents())
    found = {r.doc_id: r.component_id for r in rows if r.doc_id is not None}
    assert (found[1], found[2], found[3], found[5], found[7], found[41], found[42]) == (1, 2, 3, 4, 6, 40, 40)
    assert all(found[20 + i] == 20 + i for i in range(8))
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_repeated_text_equals_brute_force(docs):
    rows = repeated_text.remove_repeats(docs.where("doc_id != 6 and doc_id != 7")).collect()
    texts = {i: t or "" for i, t, *_ in _documents() if i not in (None, 6, 7, 8)} | {8: None}
    seen = {t.encode()[k : k + 100] for i, t, *_ in _documents() if i == 8 for k in range(len(t.encode()) - 99)}
    for i, text in sorted(texts.items()):
        if text is None:
            continue
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            part = data[k : k + 100]
            if part in seen:
                gone[k : k + 100] = True
            seen.add(part)
        want = (int(gone.sum()), hashlib.sha256(bytes(b for b, g in zip(data, gone, strict=True) if not g)).hexdigest())
        assert {(r.n_removed, hashlib.sha256(r.kept).hexdigest()) for r in rows if r.doc_id == i} == {want}, i
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0


def test_line_in_many_texts_is_split_over_tasks(spark, monkeypatch):
    rng = random.Random(6)
    line = "".join(rng.choices("abcdefgh ", k=180))  # made up, like the texts around it
    texts = {i: "".join(rng.choices("abcdefgh ", k=150)) + line[: 180 - i % 3] + "".join(rng.choices("abcdefgh ", k=150)) for i in range(60)}
    compare, most = repeated_text._compare, 10

    def bounded(source):
        batches = list(source)
        grams = [g for b in batches for g in b.column("gram").to_pylist()]
        assert max(map(grams.count, grams), default=0) <= most
        return compare(iter(batches))

    monkeypatch.setattr(repeated_text, "_compare", bounded)
    docs = spark.createDataFrame([*texts.items(), (7, texts[7])], "doc_id long, text string")
    seen, want = set(), {}
    for i, text in texts.items():
        gone = set()
        for k in range(len(text) - 99):
            if text[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(text[k : k + 100])
        want[i] = "".join(c for k, c in enumerate(text) if k not in gone).encode()
    rows = repeated_text.remove_repeats(docs, most).collect()
    assert len(rows) == 61 and {r.doc_id: bytes(r.kept) for r in rows} == want
    assert sum(r.n_removed for r in rows) > 59 * 170


def test_word_table_equals_the_tokenizer(docs):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = word_table.encode_and_decode(docs, path).collect()
    want = sorted((str(i), np.array(ids := tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)) for i, t, *_ in _documents())
    assert sorted((str(r.doc_id), bytes(r.ids), r.decoded) for r in rows) == want
    assert word_table.encode_and_decode(docs.limit(0), path).count() == 0


def test_word_of_many_ids(spark):
    rng = random.Random(5)
    long = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=160_000))  # made up: one unbroken word
    texts = [(1, "some words before"), (2, f"a {long} b"), (3, "zebras and zones after it")]
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    want = {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in texts}
    assert len(want[2]) > 1 << 16
    rows = word_table.encode_and_decode(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), path).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == want
    assert {r.doc_id: r.decoded for r in rows} == {i: tokenizer.decode(ids, skip_special_tokens=False) for i, ids in want.items()}


def test_token_files_equal_the_tokenizer(spark, docs, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    token_files.write_token_files(docs, str(tmp_path / "ids"), path)
    rows = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    want = [(i, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for i, t, *_ in _documents()]
    assert sorted((str(r.doc_id), bytes(r.ids)) for r in rows) == sorted((str(i), b) for i, b in want)
    assert [r.doc_id for r in rows] == sorted((i for i, _ in want), key=lambda i: -1 if i is None else i)
    assert [r.start for r in rows] == [sum(len(x.ids) // 4 for x in rows[:k]) for k in range(len(rows))]
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), path)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_column_of_texts_is_encoded_as_the_tokenizer_does():
    rng = random.Random(8)
    # Made up: signs whose neighbours decide where tokens start, in any order.
    signs = [" ", "  ", "\n", "\r\n", "\t", "a", "word", "'s", "'", "'re", "1", "23", ".", "-", "é", "汉", "。", "\u00a0", "\u3000", "\u2009", "“", "²", "\x85", "\x00", "\x1c", "\u200b", "🎉", "<|", "|>"]
    texts = [None, "", *("".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(20_000)), "a  "]
    path = tokenizer_file("byte_bpe_50k.json")
    encoder, tokenizer = TextEncoder(path), Tokenizer.from_file(path)
    for column in (texts, ["ends in  <|endoftext|> and goes on", *texts[:99]], [None], []):
        found = list(encoder.encode_column(pa.record_batch({"text": pa.array(column, pa.string())})))
        assert found == [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in column]


def test_new_words_of_a_column_are_tokenized_together(monkeypatch):
    path = tokenizer_file("byte_bpe_50k.json")
    encoder = TextEncoder(path)
    want = encoder.encode("some words, and others.\nMore words")
    encoder = TextEncoder(path)
    monkeypatch.setattr(encoder.ids, "tokenize", None)
    assert list(encoder.encode_column(pa.record_batch({"text": ["some words, and others.\nMore words"] * 3}))) == [want] * 3


def test_language_and_toxicity(spark, docs, tables):
    models = language.fit_languages(docs)
    rows = language.identify_languages(docs, models).collect()
    assert len(rows) == len(_documents())
    assert {r.lang_pred for r in rows if r.doc_id in (1, 2, 3)} == {"und"}
    assert {r.lang_pred for r in rows if r.doc_id in (4, 5, 6)} == {"xx"}
    assert language.fit_languages(docs.limit(0)) is None
    assert {r.lang_pred for r in language.identify_languages(docs, None).collect()} == {"und"}
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert len(scores) == len(_documents()) and all(0 <= r.score <= 1 for r in scores)
    assert toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels.limit(0))).count() == len(_documents())


def test_rare_language_has_a_usual_entropy(spark):
    rng = random.Random(7)
    common = [(i, "".join(rng.choices("abcdef ", k=12)), "xx") for i in range(40_000)]
    rare = [(50_000 + i, "".join(rng.choices("uvwxyz ", k=60)), "yy") for i in range(4)]
    models = language.fit_languages(spark.createDataFrame(common + rare, "doc_id long, text string, lang string"))
    assert models.langs == ["xx", "yy"] and np.isfinite(models.usual).all()


def test_letters_beyond_16_bits(spark, docs):
    texts = [(1, "\U0001F600\U0001F680"), (2, "12 \U0001F600 3"), (3, "\U00010330\U00010331")]
    rows = language.identify_languages(spark.createDataFrame(texts, "doc_id long, text string"), language.fit_languages(docs)).collect()
    assert {r.doc_id: (r.lang_pred, r.score > 0) for r in rows} == {1: ("und", False), 2: ("und", False), 3: ("xx", True)}
    data = np.frombuffer("\U00010330\U00010331".encode(), np.uint8)
    strings, _, letters = language.letter_strings(data, np.array([0, 4, 8]))
    assert letters.tolist() == [1, 1] and strings[0] != strings[2]


def test_rare_strings_are_learned(spark):
    texts = [(1, "ab " * 700_000, "xx"), (2, "q", "xx")]
    models = language.fit_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    assert language.find(models.tables[0][0], np.array([ord("q")], np.uint64))[1].all()


def test_toxic_segments_equal_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(200):
        at = np.flatnonzero(rng.random(30) < 0.3)
        weights = rng.integers(1, 5, len(at)).astype(float)
        scores = np.full(30, -1.0)
        scores[at] = weights
        best = max((scores[a : b + 1].sum() for a in range(30) for b in range(a, 30)), default=0)
        found = toxicity.segments(at, weights, 1.0)
        assert max((s for _, _, s in found), default=-1.0) == best
        assert all(scores[a : b + 1].sum() == s for a, b, s in found)


def test_decontamination_tolerates_two_replaced_words(spark):
    words = PASSAGE.split()
    near = words[:13]
    near[4], near[9] = "other", "words"
    far = [*near]
    far[0] = "third"
    texts = spark.createDataFrame([(1, " ".join(near)), (2, " ".join(far)), (3, None), (4, ""), (None, PASSAGE)], "doc_id long, text string")
    items = spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.equal_words) for r in decontamination.contamination(texts, items).collect()} == {(1, 1, 11), (None, 1, 13)}
    assert decontamination.contamination(texts, items.limit(0)).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.integers(-2, 3, 4).astype(float).tolist()) for i in range(300)]
    odd = [(900, None), (901, [0.0] * 4), (902, [1.0, None, 0.0, 0.0]), (903, [float("nan")] * 4), (None, [1.0] * 4), vectors[0]]
    rows = neighbours.nearest_vectors(*[spark.createDataFrame(v, "vec_id long, embedding array<double>") for v in (vectors + odd, vectors[:20] + odd)]).collect()
    usable = [(i, np.array(v)) for i, v in vectors if any(v)]
    for q, own in [x for x in usable if x[0] < 20]:
        want = sorted((-(v * own).sum() / (np.sqrt((v * v).sum()) * np.sqrt((own * own).sum())), i) for i, v in usable if i != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q] == want
    assert {r.query_id for r in rows} == {i for i, _ in usable if i < 20}


def test_url_rules(spark):
    urls = ["http://WWW.Example.com/en/1", "x://a.example.com/en/", "http://b.com", "http://b.com/", "http://c.net/es/?a", None, "no scheme", "http://net/fr/x#y"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, [0.0] * (url_filter.BUCKETS + 1)).collect()}
    assert got[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[1][2:] == ("example.com/en/", "block") and got[2][1:3] == ("", None) and got[3][2] == "com/"
    assert got[4] == ("c.net", "/es/", "net/es/", "block") and got[5] == got[6] == ("", "", None, "allow") and got[7][2] == "net/fr/"


def test_chat_round_trip():
    rng = random.Random(3)
    parts = ["#", "###", "### ", "\\", "</turn>", " ", "\n", "Assistant: ", "a", ":"]  # made up to collide with the template
    for _ in range(3000):
        text, role = "".join(rng.choice(parts) for _ in range(rng.randint(0, 9))), rng.choice(["user", "assistant", "", "a b:c", "User"])
        written, start, stop = chat.format_turn(role, text)
        assert chat.read_turns(written + written)[1][:2] == (role, text) and chat.unescape(written[start:stop]) == text


def test_pipeline_stages(spark, docs, tables, tmp_path):
    kept, ids = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, kept, tables).write.parquet(str(tmp_path / name))
        kept = spark.read.parquet(str(tmp_path / name))
        ids[name] = sorted(r.doc_id for r in kept.select("doc_id").collect() if r.doc_id is not None)
        if name != "tokens":
            assert kept.columns == docs.columns
    assert ids["near_duplicates"] == [1, 2, 3, 4, 6, 8, 8, *range(20, 28), 40]  # two texts share id 8
    assert ids["decontamination"] == [i for i in ids["repeated_text"] if i != 8]
    assert ids["tokens"] == ids["decontamination"]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).agg(F.count("*")).first()[0] == 0


def test_texts_that_share_an_id_keep_their_own_ids(spark):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [(1, "cat"), (1, "dog"), (None, "one"), (None, "two"), (2, "cat"), (1, "emu"), (1, "cat")]
    rows = word_table.encode_and_decode(spark.createDataFrame(texts, "doc_id long, text string").repartition(7), path).collect()
    assert sorted((str(r.doc_id), r.decoded) for r in rows) == sorted((str(i), tokenizer.decode(tokenizer.encode(t, add_special_tokens=False).ids)) for i, t in texts)


def test_other_tokenizer_files_are_refused(docs):
    with pytest.raises(ValueError, match="normalizer"):
        word_table.encode_and_decode(docs, tokenizer_file("byte_bpe_50k.json"))
    with pytest.raises(ValueError, match="normalizer"):
        TextEncoder(tokenizer_file("word_bpe_49k.json"))


def test_repeated_letter_strings_are_looked_up_once(monkeypatch):
    counts = {lang: np.unique(_letter_strings([text])[0], return_counts=True) for lang, text in (("x", "abab ab"), ("y", "baba cd"))}
    models = language.kneser_ney(["x", "y"], counts)
    strings = _letter_strings(["abab ab" * 500, None, "", "..", "zab"])[0]
    alone = np.concatenate([models.log_probability(strings[i : i + 1]) for i in range(len(strings))])
    looked_up, find = [], language.find
    monkeypatch.setattr(language, "find", lambda keys, own: looked_up.append(len(own)) or find(keys, own))
    assert np.array_equal(models.log_probability(strings), alone)
    assert max(looked_up) == len(np.unique(strings)) < 20


def _letter_strings(texts):
    (_, data, offsets), = arrays.text_pieces(pa.record_batch({"text": pa.array(texts, pa.string())}))
    return language.letter_strings(data, offsets)


def test_letter_strings_keep_rows_apart():
    texts = ["aB", None, "", "é 漢", "..", "x", " y"]
    strings, ends, letters = _letter_strings(texts)
    read = ["".join(chr(int(s) >> 16 * k & 0xFFFF) for k in (3, 2, 1, 0)) for s in strings]
    rows = [read[a:b] for a, b in zip([0, *ends[:-1]], ends)]
    assert rows[0] == ["   a", "  ab", " ab "] and rows[1] == rows[2] == ["    "]
    assert rows[3] == ["   é", "  é ", " é 漢", "é 漢 "] and rows[5] == ["   x", "  x "]
    assert letters.tolist() == [2, 0, 0, 2, 0, 1, 1]
