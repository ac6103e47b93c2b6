"""Encode texts into the pieces of a SentencePiece BPE model, and decode them, with array operations on Arrow batches.

Texts are cut into words where no piece of the model can reach across.  The
different words of a batch are then merged side by side: in each round, every
word merges its best pair, until no word has a pair left.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from regimelens.llm.words import text_bytes, text_slices

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
NONE = np.iinfo(np.int32).max
_CHARS = 0x110000

codecs.register_error("one_by_one", lambda e: ("�", e.start + 1))


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes of all items of the runs that begin at ``starts`` and hold ``sizes`` items, run after run."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class PairTable:
    """Values of pairs of numbers, looked up for whole arrays at once in an open hash table."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        keys = np.array([self._key(a, b) for a, b in pairs], np.int64)
        values = np.array(list(pairs.values()), np.int32)
        self.mask = (1 << (4 * len(keys)).bit_length()) - 1
        self.keys, self.values = np.full(self.mask + 1, -1, np.int64), np.full(self.mask + 1, -1, np.int32)
        place, left = self._place(keys), np.arange(len(keys))
        while len(left):
            # The first one at each free place stays, the others move on by one.
            first = np.unique(place[left], return_index=True)[1]
            first = left[first][self.keys[place[left[first]]] < 0]
            self.keys[place[first]], self.values[place[first]] = keys[first], values[first]
            left = np.setdiff1d(left, first)
            place[left] = place[left] + 1 & self.mask

    @staticmethod
    def _key(a, b):
        return a << 32 | b

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return (keys * 0x5851F42D4C957F2D >> 40 ^ keys) & self.mask

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The value of each pair, or -1."""
        keys = self._key(a.astype(np.int64), b)
        place = self._place(keys)
        held, found = self.keys[place], self.values[place]
        other = np.flatnonzero((held != keys) & (held >= 0))
        found[held != keys] = -1
        while len(other):
            place[other] = place[other] + 1 & self.mask
            held = self.keys[place[other]]
            same = held == keys[other]
            found[other[same]] = self.values[place[other[same]]]
            other = other[~same & (held >= 0)]
        return found


class Pieces:
    """The tables of one model.

    A symbol is the id of a piece, or the number of pieces plus the code point
    for a character that is no piece of its own.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = n = model.vocab_size()
        if model.normalize(" ﬁ  ") != f"{SPACE * 2}ﬁ{SPACE * 2}":
            raise ValueError("only models that change nothing but spaces, and put one before the text, are supported")
        names = [model.id_to_piece(i) for i in range(n)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(n)]
        pieces = {name: i for i, name in enumerate(names) if not special[i]}
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        if not all(map(model.is_byte, self.bytes.tolist())):
            raise ValueError("only models with a piece for each byte are supported")
        if any(SPACE in name.lstrip(SPACE) for name in pieces):
            raise ValueError("only models whose pieces hold spaces at their start are supported")

        # A long run of spaces is taken from its left in the longest piece, if such pieces come last and are all equally good.
        blanks = {name: model.get_score(i) for name, i in pieces.items() if len(name) > 1 and not name.strip(SPACE)}
        longest = max(blanks, key=len, default="")
        last = set(blanks.values()) == {min(map(model.get_score, pieces.values()))}
        cut = last and all(model.encode(" " * n)[0] == pieces[longest] for n in range(len(longest) - 1, 2 * len(longest)))
        self.blanks = len(longest) if cut else None

        scores = np.array([-model.get_score(i) for i in range(n)])
        # The last one is for -1, no piece.
        self.rank = np.append(np.unique(scores, return_inverse=True)[1], NONE).astype(np.int32)
        self.char = np.arange(_CHARS) + n
        for name, i in pieces.items():
            if len(name) == 1:
                self.char[ord(name)] = i

        def symbol(part: str) -> int | None:
            return self.char[ord(part)] if len(part) == 1 else pieces.get(part)

        merges, inner = {}, {}
        for name, i in pieces.items():
            inner.update(dict.fromkeys(zip(map(ord, name), map(ord, name[1:])), 1))
            for cut in range(1, len(name)):
                left, right = symbol(name[:cut]), symbol(name[cut:])
                if left is not None and right is not None:
                    merges[int(left), int(right)] = i
        self.merges, self.inner = PairTable(merges), PairTable(inner)

        shown = [b"" if model.is_control(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        shown[model.unk_id()] = " ⁇ ".encode()
        for b, i in enumerate(self.bytes.tolist()):
            shown[i] = bytes([b])
        self.shown = np.frombuffer(b"".join(shown), np.uint8)
        self.shown_sizes = np.array([len(s) for s in shown], np.int64)
        self.shown_starts = np.cumsum(self.shown_sizes) - self.shown_sizes

    def _results(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that two neighbours make, and its rank; the rank is ``NONE`` if they make none."""
        made = self.merges.find(left, right)
        return made, self.rank[made]

    def merge(self, chars: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of words given as code points; ``firsts`` marks the first character of each word.

        Returns the symbols and the index of the first character of each.
        """
        places, symbols = np.arange(len(chars)), self.char[chars]
        # Parts are cut wherever no piece holds the two neighbours.
        begins = firsts.copy()
        begins[1:] |= self.inner.find(chars[:-1], chars[1:]) < 0
        done = []
        made, ranks = self._results(symbols, np.append(symbols[1:], 0))
        ranks[np.append(begins[1:], True)] = NONE
        while len(symbols):
            starts = np.flatnonzero(begins)
            sizes = np.diff(starts, append=len(symbols))
            best = np.minimum.reduceat(ranks, starts)
            ended = np.repeat(best == NONE, sizes)
            if ended.any():
                done.append((places[ended], symbols[ended]))
                places, symbols, begins, made, ranks = (x[~ended] for x in (places, symbols, begins, made, ranks))
                sizes, best = sizes[best < NONE], best[best < NONE]
                if not len(symbols):
                    break
            part = np.repeat(np.arange(len(sizes)), sizes)
            hits = np.flatnonzero(ranks == best[part])
            # Of pairs that overlap, the first one merges, then the third one, and so on.
            chain = np.diff(hits, prepend=-2) > 1
            hits = hits[(np.arange(len(hits)) - np.flatnonzero(chain)[np.cumsum(chain) - 1]) % 2 == 0]
            hits = self._until_better(symbols, begins, made, hits, part[hits], best)

            symbols[hits] = made[hits]
            stays = np.ones(len(symbols), bool)
            stays[hits + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[hits] = True
            places, symbols, begins, made, ranks, changed = (x[stays] for x in (places, symbols, begins, made, ranks, changed))
            changed[:-1] |= changed[1:]
            at = np.flatnonzero(changed)
            after = np.minimum(at + 1, len(symbols) - 1)
            made[at], fresh = self._results(symbols[at], symbols[after])
            ranks[at] = np.where(begins[after] | (at == after), NONE, fresh)
        if not done:
            return symbols, places
        places, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(places, kind="stable")
        return symbols[order], places[order]

    def _until_better(self, symbols, begins, made, hits, part, best) -> np.ndarray:
        """Drop the merges of a part that come after one whose result makes a pair at least as good: that pair is next."""
        several = np.bincount(part, minlength=len(best))[part] > 1
        if not several.any():
            return hits
        some, own = hits[several], part[several]
        new = made[some]
        joined = np.diff(some, prepend=-3) == 2
        before = np.where(joined, np.roll(new, 1), symbols[some - 1])
        last = len(symbols) - 1
        after = np.minimum(some + 2, last)
        left = np.where(begins[some], NONE, self._results(before, new)[1])
        right = np.where(begins[after] | (some + 2 > last), NONE, self._results(new, symbols[after])[1])
        stops = np.minimum(left, right) <= best[own]
        earlier = np.cumsum(stops) - stops
        first = np.flatnonzero(np.diff(own, prepend=-1))
        kept = earlier == np.repeat(earlier[first], np.diff(first, append=len(own)))
        return np.sort(np.concatenate((hits[~several], some[kept])))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces of a large-string array in order, and the index of each text's first one (one more entry than texts)."""
        filled = pc.binary_length(texts).to_numpy() > 0
        spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts.filter(pa.array(filled)), pa.scalar("", pa.large_string()))
        ids, firsts = self.encode_spaced(spaced)
        counts = np.zeros(len(texts), np.int64)
        counts[filled] = np.diff(firsts)
        return ids, np.concatenate(([0], np.cumsum(counts)))

    def encode_spaced(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode`, for texts that already start with the space that is put before a text."""
        raw, offsets = text_bytes(pc.replace_substring(texts, SPACE, " "))
        if not len(raw):
            return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        space = raw == 32
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[offsets[:-1]] = True
        if self.blanks:
            runs, at = np.flatnonzero(begins), np.flatnonzero(space)
            begins[at] |= (at - runs[np.searchsorted(runs, at, "right") - 1]) % self.blanks == 0
        starts = np.flatnonzero(begins)
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(raw))), pa.py_buffer(raw)).dictionary_encode()

        different, ends = text_bytes(words.dictionary)
        chars = np.frombuffer(different.tobytes().decode().replace(" ", SPACE).encode("utf-32-le"), np.uint32)
        begin = np.zeros(len(different) + 1, bool)
        begin[ends] = True
        symbols, places = self.merge(chars, begin[:-1][different & 0xC0 != 0x80])
        word_of = np.cumsum(begin[:-1][different & 0xC0 != 0x80])[places] - 1

        # A character without a piece becomes its bytes.
        rare = symbols >= self.size
        points = symbols[rare] - self.size
        sizes = np.ones(len(symbols), np.int64)
        sizes[rare] = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        ids = np.repeat(symbols, sizes).astype(np.int32)
        spelled = np.frombuffer(points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        ids[np.repeat(rare, sizes)] = self.bytes[spelled]
        held = np.bincount(word_of, weights=sizes, minlength=len(words.dictionary)).astype(np.int64)

        codes = words.indices.to_numpy()
        before = np.concatenate(([0], np.cumsum(held[codes])))
        return ids[ragged((np.cumsum(held) - held)[codes], held[codes])], before[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, firsts: np.ndarray) -> pa.Array:
        """Texts of lists of ids, given as by :meth:`encode`.  The space put before a text goes; bytes that are no text become U+FFFD."""
        sizes = self.shown_sizes[ids]
        raw = self.shown[ragged(self.shown_starts[ids], sizes)]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        offsets = ends[firsts]
        heads = offsets[:-1][offsets[1:] > offsets[:-1]]
        put = (raw[heads] == 32) & (ids[np.searchsorted(ends, heads, "right") - 1] != self.bytes[32])
        kept = np.ones(len(raw) + 1, bool)
        kept[heads[put]] = False
        offsets = np.concatenate(([0], np.cumsum(kept)))[offsets]
        raw = raw[kept[:-1]]
        try:
            raw.tobytes().decode()
        except UnicodeDecodeError:
            return pa.array([raw[a:b].tobytes().decode(errors="one_by_one") for a, b in zip(offsets, offsets[1:])], pa.large_string())
        return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(raw))


@cache
def load_pieces(name: str) -> Pieces:
    """The tables of a model file that was sent to the executors."""
    return Pieces(SparkFiles.get(name))


def send_model(docs: DataFrame, model: str | None) -> str:
    """Send a model file to the executors; its name there."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_pieces(docs: DataFrame, model: str | None = None, decoded: bool = False) -> DataFrame:
    """Ids of the pieces of each text: ``doc_id`` and ``ids``, without begin or end ids, one row for each row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``model``
    is the path of a SentencePiece BPE model; by default the one in the folder
    that the environment variable TOKENIZER_DIR names.  The ids equal those of
    the model's own library.  Null and empty texts have no ids.  With
    ``decoded``, a column of that name holds the text that the ids stand for, as
    from :func:`decode_pieces`, without sending them to another worker.
    """
    name = send_model(docs, model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(name)
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                ids, firsts = pieces.encode(texts)
                lists = pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(ids))
                columns = [batch.column(0).slice(first, len(texts)), lists]
                if decoded:
                    columns.append(pieces.decode(ids, firsts).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][: len(columns)])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>" + ", decoded string" * decoded)


def decode_pieces(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """Texts of lists of ids: all columns of ``encoded``, then ``text``, which replaces a column of that name.

    ``encoded`` has ``ids``; a null or empty list gives an empty text, and a null
    in a list is left out.
    """
    name = send_model(encoded, model)
    others = [c for c in encoded.columns if c != "text"]
    schema = encoded.select(others).schema.add("text", "string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(name)
        for batch in batches:
            lists = batch.column(others.index("ids"))
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            ids, firsts = lists.flatten(), np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
            if ids.null_count:
                known = ids.is_valid().to_numpy(zero_copy_only=False)
                ids, firsts = ids.drop_null(), np.concatenate(([0], np.cumsum(known)))[firsts]
            texts = pieces.decode(ids.to_numpy(), firsts)
            yield pa.RecordBatch.from_arrays([*batch.columns, texts.cast(pa.string())], [*others, "text"])

    return encoded.select(others).mapInArrow(decode, schema)
