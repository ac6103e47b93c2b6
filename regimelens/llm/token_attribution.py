"""Token counts of document sections from one encoding of the whole document."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame

RANKS = "byte_bpe_50k.tiktoken"
# How the vocabulary's authors split text into pieces before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space this long would overflow the stack of the pattern's matcher.  These are the characters it takes for white space.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@cache
def _encoder(name: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file sent to the executors, and the number of bytes of each token."""
    with open(SparkFiles.get(name), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text, also of one with very long white space.

    The pattern makes one piece of white space, except that its last character
    goes with the word that follows.  Such pieces are cut out here.
    """
    ids, at = [], 0
    for space in _LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        ids += encoding.encode_ordinary(text[at : space.start()])
        ids += encoding._encode_single_piece(text[space.start() : end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def attribute(ends: np.ndarray, borders: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section, from the end offset of each token and the start offset of each section but the first."""
    starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
    if rule == "first":
        at = starts
    elif rule == "last":
        at = ends - 1
    else:
        raise ValueError(f"unknown rule {rule!r}: first or last")
    return np.bincount(np.searchsorted(borders, at, "right"), minlength=len(borders) + 1)


def section_tokens(docs: DataFrame, ranks: str | None = None, sections: str = "\n", rule: str = "first") -> DataFrame:
    """Count tokens of whole documents and of their sections.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A section
    ends after each ``sections`` string, which belongs to it.  ``ranks`` is the
    path of a byte-pair rank file; by default the English one in the folder that
    the environment variable TOKENIZER_DIR names.  Returns for each row
    ``doc_id``, ``n_tokens`` and ``section_tokens``, whose sum is ``n_tokens``.

    Each text is encoded once, so that a token may reach over a border.  Such a
    token counts for the section that holds its ``first`` or its ``last`` byte,
    as ``rule`` says.  A null text has 0 tokens and no sections; an empty one has
    one section with 0 tokens.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    docs.sparkSession.sparkContext.addFile(path)
    name, mark = os.path.basename(path), sections.encode()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = _encoder(name)
        for batch in batches:
            totals, parts = [], []
            for text in batch.column(1):
                if not text.is_valid:
                    totals.append(0)
                    parts.append([])
                    continue
                data = text.as_py()
                ends = np.cumsum(sizes[np.array(encode(encoding, data), np.int64)])
                pieces = data.encode().split(mark)
                borders = np.cumsum([len(p) + len(mark) for p in pieces[:-1]], dtype=np.int64)
                totals.append(len(ends))
                parts.append(attribute(ends, borders, rule))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(parts, pa.list_(pa.int64()))],
                ["doc_id", "n_tokens", "section_tokens"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long, section_tokens array<long>")
