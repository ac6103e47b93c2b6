"""Align the tokens that two tokenizers make of the same text.

Tokens are spans of bytes.  Every token points to the token of the other
tokenizer that overlaps it and reaches farthest to the right.  Following the
pointers, with steps that double, ends at the last token of each group of spans
that overlap, which names the group.  Both tokenizers start a new token at a
space after a word, so texts are cut there and equal words are aligned once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regimelens.llm.piece_encoding import SPACE, load_pieces, ragged, send_model
from regimelens.llm.words import text_bytes, text_slices

BYTE_MODEL = "byte_bpe_50k.json"
#: Text handled at once; a token of a word not seen before takes about 200 bytes for a moment.
SLICE_BYTES = 1 << 18
#: Documents whose links are looked up at once.
ROWS = 256
# Bytes that end a character that some tokenizer takes for white space.
_BLANK = np.isin(np.arange(256), [chr(c).encode()[-1] for c in range(0x3001) if chr(c).isspace()])
ALIGNED = "doc_id long, n_a long, n_b long, groups string, ends_a array<int>, ends_b array<int>"


@cache
def _byte_tokenizer(name: str) -> tuple[Tokenizer, np.ndarray]:
    """A byte-level tokenizer that was sent to the executors, and the number of bytes of each token."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    tokenizer.encode_special_tokens = True
    # In such a vocabulary each character stands for one byte, so that the tokens spell any text.
    sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        sizes[i] = len(token)
    return tokenizer, sizes


def overlap_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the groups of overlapping tokens, from the end offsets of two ways to cut the same bytes.

    Returns the group of each token of the first and of the second way.
    """
    n = len(ends_a)
    # The token of the other way that holds the last byte.  Of two that end together, the second way's one is last.
    holds_a, holds_b = (np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0)) for ends in (ends_a, ends_b))
    far_a, far_b = n + holds_b[ends_a - 1], holds_a[ends_b - 1]
    far_b = np.where(ends_a[far_b] > ends_b, far_b, n + np.arange(len(ends_b)))
    to = np.concatenate((far_a, far_b))
    last = to == np.arange(len(to))
    while True:
        further = to[to]
        if np.array_equal(further, to):
            break
        to = further
    group = (np.cumsum(last) - 1)[to]
    return group[:n], group[n:]


def _byte_tokens(words: pa.Array, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte-level tokens of words that start with a space: ids, numbers of bytes, and the index of each word's first token."""
    encoder, sizes = _byte_tokenizer(name)
    raw, offsets = text_bytes(words)
    # Words stand side by side as in a text; only one that ends in white space would run into the next one.
    cuts = np.unique(np.concatenate(([0], offsets[1:][_BLANK[raw[offsets[1:] - 1]]], offsets[-1:])))
    parts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(raw))
    found = encoder.encode_batch_fast(parts.to_pylist(), add_special_tokens=False)
    ids = np.concatenate([np.empty(0, np.int32), *(np.array(e.ids, np.int32) for e in found)])
    return ids, sizes[ids], np.searchsorted(np.cumsum(sizes[ids]), offsets, "right")


def _align(words: pa.Array, tokenizer: str, model: str) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Align the tokens of different words that start with a space.

    Returns for each word its numbers of tokens and of groups (three columns), the
    ids of the last tokens of all groups (two columns), and each word's groups as
    text.
    """
    pieces = load_pieces(model)
    ids_b, firsts_b = pieces.encode_spaced(words)
    ids_a, sizes_a, firsts_a = _byte_tokens(words, tokenizer)
    groups = overlap_groups(np.cumsum(sizes_a), np.cumsum(pieces.shown_sizes[ids_b]))
    n_groups = int(groups[0][-1]) + 1 if len(ids_a) else 0
    last, sides = [], []
    for group, ids in zip(groups, (ids_a, ids_b)):
        firsts = np.searchsorted(group, np.arange(n_groups + 1))
        last.append(ids[firsts[1:] - 1])
        sides.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(ids).cast(pa.string())), ","))
    # The first token of each word starts a group.
    before = np.append(groups[0], n_groups)[firsts_a]
    texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(before, pa.int32()), pc.binary_join_element_wise(*sides, "|")), ";")
    return np.column_stack([np.diff(x) for x in (firsts_a, firsts_b, before)]), np.column_stack(last), texts


def align_tokens(docs: DataFrame, byte_model: str | None = None, piece_model: str | None = None) -> DataFrame:
    """Groups of tokens of two tokenizers that cover the same bytes, one row for each row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A space is
    put before each text.  Tokens ``a`` are those of the byte-level tokenizer in
    the file ``byte_model``, tokens ``b`` those of the SentencePiece BPE model
    ``piece_model``; by default these are files in the folder that the
    environment variable TOKENIZER_DIR names.  Strings of special tokens are
    plain text.  A group ends at each byte offset where tokens of both end.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, ``groups`` with
    the ids of all groups, as in ``a1,a2|b1;a3|b2,b3``, and the ids of the last
    tokens of each group, ``ends_a`` and ``ends_b``.

    A text has no tokens if it is null or empty, or if the tokens of one
    tokenizer do not spell it, as with U+2581, which pieces read as a space.
    """
    path = byte_model or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_MODEL)
    docs.sparkSession.sparkContext.addFile(path)
    name_a, name_b = os.path.basename(path), send_model(docs, piece_model)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column(1), SLICE_BYTES):
                # Pieces read U+2581 as a space, and so do not spell a text that holds it.
                spelled = pc.and_not(pc.not_equal(texts, ""), pc.match_substring(texts, SPACE))
                spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts.filter(spelled), pa.scalar("", pa.large_string()))
                raw, offsets = text_bytes(spaced)
                begins = raw == 32
                begins[1:] &= ~_BLANK[raw[:-1]]
                begins[offsets[:-1]] = True
                starts = np.flatnonzero(begins)
                words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(raw))), pa.py_buffer(raw)).dictionary_encode()
                counts, last, groups = _align(words.dictionary, name_a, name_b)

                n_words = np.zeros(len(texts), np.int64)
                n_words[spelled.to_numpy(zero_copy_only=False)] = np.diff(np.searchsorted(starts, offsets))
                firsts, codes = np.concatenate(([0], np.cumsum(n_words))), words.indices.to_numpy()
                sums = np.vstack(([0, 0, 0], np.cumsum(counts[codes], axis=0)))[firsts]
                n_groups = counts[:, 2]
                ends = last[ragged((np.cumsum(n_groups) - n_groups)[codes], n_groups[codes])]
                names = pc.binary_join(pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), groups.take(pa.array(codes))), ";")
                border = pa.array(sums[:, 2], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(texts)),
                        *(pa.array(np.diff(sums[:, i])) for i in (0, 1)),
                        names,
                        *(pa.ListArray.from_arrays(border, pa.array(np.ascontiguousarray(ends[:, i]))) for i in (0, 1)),
                    ],
                    ["doc_id", "n_a", "n_b", "groups", "ends_a", "ends_b"],
                )
                # Memory of finished slices goes back to the machine, where the executor's other processes need it.
                pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text").mapInArrow(align, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often tokens of both tokenizers end together: ids ``a`` and ``b``, and ``links``, over all groups of ``aligned``.

    Of two tokens that end together, one is the end of the other.  So there are no
    more rows than bytes in both vocabularies, whatever the number of documents.
    """
    return aligned.select(F.inline(F.arrays_zip("ends_a", "ends_b")).alias("a", "b")).groupBy("a", "b").agg(F.count("*").alias("links"))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Weigh the links of each row of ``aligned`` by their ``counts`` in a corpus, as from :func:`link_counts`.

    Returns the columns of ``aligned`` without ``ends_a`` and ``ends_b``, then
    ``n_links``, their number, ``n_best``, the links that no other one with the same
    ``b`` is more frequent than, and ``count_sum``, the sum of the counts of all
    links.  They replace columns of those names.
    """
    table = counts.toArrow().combine_chunks()
    a, b, links = (table.column(c).to_numpy().astype(np.int64) for c in ("a", "b", "links"))
    pairs = b << 32 | a
    order = np.argsort(pairs)
    pairs, links, b = pairs[order], links[order], b[order]
    begins = np.flatnonzero(np.diff(b, prepend=-1))
    best = links == np.repeat(np.maximum.reduceat(links, begins), np.diff(begins, append=len(b))) if len(b) else links == 0
    sent = aligned.sparkSession.sparkContext.broadcast((pairs, links, best))
    ends, sums = ["ends_a", "ends_b"], ["n_links", "n_best", "count_sum"]
    others = [c for c in aligned.columns if c not in ends + sums]
    schema = aligned.select(others).schema
    for name in sums:
        schema = schema.add(name, "long")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, best = sent.value
        for whole in batches:
            for batch in (whole.slice(i, ROWS) for i in range(0, len(whole), ROWS)):
                *kept, a, b = batch.columns
                sizes = pc.fill_null(pc.list_value_length(a), 0).to_numpy(zero_copy_only=False)
                firsts = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
                a, b = (x.flatten().to_numpy().astype(np.int64) for x in (a, b))
                at = np.searchsorted(pairs, b << 32 | a)
                found = [np.diff(firsts), *(np.diff(np.concatenate(([0], np.cumsum(x[at], dtype=np.int64)))[firsts]) for x in (best, links))]
                yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, found)], others + sums)

    return aligned.select(*others, *ends).mapInArrow(score, schema)
