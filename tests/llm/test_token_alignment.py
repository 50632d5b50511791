"""Links between two tokenizers' tokens equal those found by comparing byte ranges pair by pair."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm import token_alignment
from tessera.llm.words import BYTE_LETTERS, tokenizer_file

SCHEMA = "doc_id long, text string, slice long, n_a string"
# Made up; some with signs that one of the tokenizers does not keep.
TEXTS = ["the cat sat on the mat", "  two  spaces\tand\n\nlines ", "ein Straßenbahnhaltestellenschild", "漢字と仮名 \U0001F680 ok", "a▁b unusual zebra", "", None, " ", "a",
         "some <|endoftext|> and <s> inside", "\x00 null byte", "the cat sat on the mat", "é combined", "0123456789 1,000.50", "x" * 3000 + " yes", "ﬁ ligature … ½"]


def _expected(texts):
    letters = {letter: byte for byte, letter in BYTE_LETTERS.items()}
    a, b = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    rows, counts = [], Counter()
    for text in texts:
        a_ids, b_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        a_parts = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
        b_parts = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in b_ids for p in [b.id_to_piece(i)]]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == b" " + text.encode():
            rows.append(((0,) * 4, [], ""))
            continue
        ranges = []
        for ids, parts in ((a_ids, a_parts), (b_ids, b_parts)):
            ends = [sum(map(len, parts[: k + 1])) for k in range(len(parts))]
            ranges.append([(i, end - len(part), end) for i, part, end in zip(ids, parts, ends, strict=True)])
        links = [(i, j) for i, s, e in ranges[0] for j, t, f in ranges[1] if s < f and t < e]
        cuts = sorted({e for *_, e in ranges[0]} & {e for *_, e in ranges[1]})
        groups = ";".join("|".join(",".join(str(i) for i, s, _ in side if start <= s < stop) for side in ranges) for start, stop in zip([0, *cuts], cuts, strict=False))
        rows.append(((len(a_ids), len(b_ids), len(cuts), len(links)), links, groups))
        counts.update(links)
    return rows, counts


@pytest.mark.parametrize("slice_bytes", [8 << 20, 60])
def test_alignment_equals_comparison_of_ranges(spark, slice_bytes):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    docs = spark.createDataFrame([(None if i == 3 else i, t, 1, "x") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], 2, None)], SCHEMA).repartition(3)
    found = token_alignment.TokenAlignment(docs, *files, slice_bytes)
    rows, counts = _expected([*TEXTS, TEXTS[0]])
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    assert {(r.a_id, r.b_id): (r.total, r.best) for r in found.pairs.collect()} == {p: (n, n == best[p[1]]) for p, n in counts.items()}
    want = [(i, *sizes, sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "") for i, (sizes, links, groups) in zip([*range(3), None, *range(4, len(TEXTS)), 0], rows, strict=True)]
    assert sorted(map(tuple, found.documents().collect()), key=str) == sorted(want, key=str)
    assert sum(w[1] == 0 for w in want) == 3
    groups = token_alignment.token_groups(docs, *files).collect()
    assert sorted(r.groups for r in groups) == sorted(g for *_, g in rows)


def test_no_texts(spark):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    for rows in ([], [(1, None, 1, "x")]):
        found = token_alignment.TokenAlignment(spark.createDataFrame(rows, SCHEMA), *files)
        assert [tuple(r) for r in found.documents().collect()] == [(1, 0, 0, 0, 0, 0, 0, "")] * len(rows)
        assert found.pairs.count() == 0
