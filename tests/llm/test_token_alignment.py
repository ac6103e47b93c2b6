"""Aligned tokens against spans compared one by one."""

from __future__ import annotations

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from regimelens.llm.piece_encoding import MODEL
from regimelens.llm.queries import aligned_tokens
from regimelens.llm.token_alignment import BYTE_MODEL, align_tokens, link_counts, overlap_groups, score_links


def test_groups_of_random_cuts():
    rng = random.Random(5)
    for _ in range(500):
        n = rng.randint(1, 60)
        cuts = [sorted({*rng.sample(range(1, n + 1), rng.randint(0, n)), n}) for _ in range(2)]
        common = sorted(set(cuts[0]) & set(cuts[1]))
        expected = [[sum(c < end for c in common) for end in ends] for ends in cuts]
        assert [g.tolist() for g in overlap_groups(*map(np.array, cuts))] == expected


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, BYTE_MODEL))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, MODEL))


def spans(tokenizers, text):
    """Ids and end offsets of the tokens of both tokenizers, or nothing if they do not spell the text."""
    if not text:
        return [], []
    a, b = tokenizers
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    ids_b = b.encode(text)
    found = []
    # In a byte-level vocabulary each character stands for one byte.
    size_a = [len(a.id_to_token(i)) for i in ids_a]
    shown_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if b"".join(shown_b) != (" " + text).encode():
        return [], []
    for ids, sizes in ((ids_a, size_a), (ids_b, map(len, shown_b))):
        ends, row = 0, []
        for i, size in zip(ids, sizes):
            ends += size
            row.append((i, ends))
        found.append(row)
    return found


def expected_groups(found):
    common = sorted({end for _, end in found[0]} & {end for _, end in found[1]}) if found[0] else []
    groups = [([], []) for _ in common]
    for side, row in enumerate(found):
        for i, end in row:
            groups[bisect_left(common, end)][side].append(i)
    return groups


def spell(groups):
    return ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)


def test_alignment_of_documents(spark, docs, texts, no_docs, tokenizers):
    odd = ["<|endoftext|></s>", "▁a b", "a▁", "漢字 😀😀 é\0", " " * 300, "\n\n  x\t", "don't 12345", "日本語テキスト ﬁ"]
    rows = texts + [(9000 + i, t) for i, t in enumerate(odd)] + [(None, "no id"), (9000, "<|endoftext|></s>")]
    aligned = align_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).cache()
    expected = [(i, expected_groups(spans(tokenizers, t))) for i, t in rows]
    found = [(r.doc_id, r.groups, r.ends_a, r.ends_b) for r in aligned.collect()]
    assert sorted(found, key=str) == sorted(((i, spell(g), [a[-1] for a, _ in g], [b[-1] for _, b in g]) for i, g in expected), key=str)

    counts = Counter((a[-1], b[-1]) for _, groups in expected for a, b in groups)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    scored = [(r.doc_id, r.n_best, r.count_sum) for r in score_links(aligned, link_counts(aligned)).collect()]
    links = [(i, [(a[-1], b[-1]) for a, b in groups]) for i, groups in expected]
    assert sorted(scored, key=str) == sorted(((i, sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own)) for i, own in links), key=str)
    none = align_tokens(no_docs)
    assert score_links(none, link_counts(none)).count() == 0


def test_digests_of_groups(spark, data_dir, tokenizers):
    root = os.path.join(data_dir, "odd")
    docs = dict(map(tuple, spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "text").collect()))
    for r in aligned_tokens(spark, root).collect():
        found = spans(tokenizers, docs[r.doc_id])
        groups = expected_groups(found)
        digest = hashlib.sha256(spell(groups).encode()).hexdigest() if groups else ""
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == (*map(len, found), len(groups), len(groups), digest)
