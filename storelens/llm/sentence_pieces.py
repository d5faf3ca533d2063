"""SentencePiece BPE encoding and decoding through a suffix array.

A task collects the distinct words of its texts and joins them into one string.
It sorts that string's suffixes, finds the occurrences of every vocabulary piece
as one range of the suffix array by binary search, and sorts the resulting edges
(piece from position to position) by their end. Relaxing them in that order gives
the one BPE segmentation of each word: of all pieces that end at a position, the
right one is the piece that byte-pair merging would leave beside the last piece
before it. All words relax at once, position by position.

The ids equal those of the SentencePiece library for BPE models with an identity
normaliser, a dummy prefix and byte fallback. Decoding returns the text; only the
character U+2581, which such models use for a space, comes back as a space.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.text_batches import MAX_WORDS, WordNumbers, ranges, steps

SPACE = "▁"
# Longer words are cut where no merge can cross. Units that stay longer, and words after several spaces, where equal
# merges tie, are merged pair by pair.
MAX_RELAXED = 200
# Words whose suffixes are sorted together: few enough that their edges stay in a processor's cache.
WORDS_AT_ONCE = 12_000
ANSWER_BITS = 20
NO_MERGE = np.iinfo(np.int64).max


def sort_suffixes(codes: np.ndarray, width: int) -> np.ndarray:
    """Positions of ``codes`` (uint16) in the order of the ``width`` codes that follow; ties in any order.

    Starts with four codes as one integer and doubles the compared length with each sort.
    """
    padded = np.concatenate([codes, np.zeros(3, np.uint16)]).astype(np.uint64)
    size = len(codes)
    key = padded[:size] << 48 | padded[1:size + 1] << 32 | padded[2:size + 2] << 16 | padded[3:size + 3]
    compared = 4
    while True:
        order = np.argsort(key)
        if compared >= width:
            return order
        ordered = key[order]
        rank = np.zeros(size + compared, np.uint64)
        rank[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        key = rank[:size] << 32 | rank[compared:]
        compared *= 2


def merge_pairs(text: str, scores: dict[str, float]) -> tuple[list[str], tuple[str, str] | None]:
    """Byte-pair merging itself: the pieces of ``text``, and the two parts of the last merge."""
    parts: list[str | None] = list(text)
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    queue: list[tuple[float, int, int, str]] = []

    def offer(i: int, j: int) -> None:
        if i >= 0 and j < len(parts) and (joined := parts[i] + parts[j]) in scores:
            heapq.heappush(queue, (-scores[joined], i, j, joined))

    for i in range(len(parts) - 1):
        offer(i, i + 1)
    last = None
    while queue:
        _, i, j, joined = heapq.heappop(queue)
        if parts[i] is None or parts[j] is None or after[i] != j or parts[i] + parts[j] != joined:
            continue
        last = (parts[i], parts[j])
        parts[i], parts[j] = joined, None
        after[i] = after[j]
        if after[j] < len(parts):
            before[after[j]] = i
        offer(before[i], i)
        offer(i, after[i])
    return [p for p in parts if p is not None], last


@dataclass
class PieceModel:
    """A BPE vocabulary: surfaces, scores, and how merging builds each piece.

    Ids from ``size`` on stand for single characters without a piece of their own.
    """

    size: int
    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    surfaces: list[bytes]
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a model file, on the driver; the tables go to the tasks with the plan."""
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                                                or model.is_unused(i))]
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        surfaces = [b""] * size
        for i in plain:
            surfaces[i] = names[i].replace(SPACE, " ").encode()
        for value, i in enumerate(byte_ids):
            surfaces[i] = bytes([value])
        return cls.build(size, {names[i]: model.get_score(i) for i in plain}, {names[i]: i for i in plain},
                         byte_ids, surfaces)

    @classmethod
    def build(cls, size: int, scores: dict[str, float], ids: dict[str, int], byte_ids: list[int],
              surfaces: list[bytes]) -> PieceModel:
        ids = dict(ids)
        for char in sorted({c for piece in scores for c in piece} - set(ids)):
            ids[char] = size + 1 + len(ids)
        top = max(ids.values()) + 1
        rank, left, right = np.full(top, -1), np.full(top, -1), np.full(top, -1)
        place = {s: n for n, s in enumerate(sorted({-s for s in scores.values()}))}
        pairs = {}
        for piece, score in scores.items():
            if len(piece) == 1:
                continue
            parts, last = merge_pairs(piece, scores)
            if len(parts) > 1 or last is None:
                del ids[piece]  # merging never leaves this piece
                continue
            i, a, b = ids[piece], ids[last[0]], ids[last[1]]
            rank[i], left[i], right[i] = place[-score], a, b
            pairs[a * top + b] = place[-score]
        keys = np.array(sorted(pairs), np.int64)
        return cls(size, scores, ids, byte_ids, surfaces, rank, left, right, keys,
                   np.array([pairs[k] for k in keys.tolist()], np.int64))

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of piece ``a`` followed by piece ``b`` ends in just these two.

        Undoes the merges at the border, latest first. A pair of parts that would have
        merged before the merge just undone means that the border would have been crossed.
        """
        apart = np.ones(len(a), bool)
        live = np.flatnonzero((a != self.size) & (b != self.size))
        x, y, limit = a[live], b[live], np.full(len(live), NO_MERGE)
        while len(live):
            key = x * len(self.rank) + y
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            crossed = (self.pair_keys[at] == key) & (self.pair_ranks[at] < limit)
            apart[live[crossed]] = False
            rank_x, rank_y = self.rank[x], self.rank[y]
            undo_x = rank_x > rank_y
            go = ~crossed & (np.maximum(rank_x, rank_y) >= 0)
            limit = np.where(undo_x, rank_x, rank_y + 1)[go]
            x, y = np.where(undo_x, self.right[x], x)[go], np.where(undo_x, y, self.left[y])[go]
            live = live[go]
        return apart


class Encoder:
    """Encodes texts in one task and remembers the ids of the words it has met."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        # Answers about pairs of pieces, each kept where its hash points until another takes the place.
        self.asked = np.full(1 << ANSWER_BITS, -1)
        self.answers = np.zeros(1 << ANSWER_BITS, bool)
        # Characters by their place in the vocabulary's alphabet; 0 ends a word, 1 is any other character.
        alphabet = sorted({c for piece in model.ids for c in piece})
        self.char_codes = np.ones(0x110000, np.uint16)
        self.char_codes[[ord(c) for c in alphabet]] = np.arange(2, len(alphabet) + 2)
        places = {c: n for n, c in enumerate(alphabet, 2)}
        self.neighbours = np.array(sorted({places[a] << 16 | places[b] for p in model.scores for a, b in zip(p, p[1:])}), np.int64)
        pieces = [p for p in model.ids if len(p) > 1 or model.ids[p] < model.size]
        self.piece_ids = np.array([model.ids[p] for p in pieces], np.int64)
        self.piece_lengths = np.array([len(p) for p in pieces], np.int64)
        self.width = int(self.piece_lengths.max())
        low = np.zeros((len(pieces), self.width), ">u2")
        high = np.full((len(pieces), self.width), 0xFFFF, ">u2")
        for row, piece in enumerate(pieces):
            low[row, :len(piece)] = high[row, :len(piece)] = self.char_codes[[ord(c) for c in piece]]
        self.low, self.high = self._keys(low), self._keys(high)
        self._forget()

    def _keys(self, codes: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(codes).view(f"S{2 * self.width}").ravel()

    def _forget(self) -> None:
        self.words = WordNumbers()
        self.starts, self.counts, self.ids = (np.zeros(0, np.int64) for _ in range(3))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and the number of ids of each text."""
        if len(self.words) > MAX_WORDS:
            self._forget()
        word_counts, numbers = np.zeros(len(texts), np.int64), []
        for row, text in enumerate(texts):
            if text:
                words = split_words(text)
                word_counts[row] = len(words)
                numbers.append(self.words.numbers(words))
        self._learn(self.words.take_fresh())
        if not numbers:
            return np.zeros(0, np.int64), word_counts
        numbers = np.concatenate(numbers)
        counts = self.counts[numbers]
        ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum(word_counts)]
        return self.ids[ranges(self.starts[numbers], counts)], np.diff(ends, prepend=0)

    def _learn(self, words: list[str]) -> None:
        """Encode words not met before and append them to the tables."""
        if not words:
            return
        units: list[str] = []
        owners: list[int] = []
        merged: dict[int, list[int]] = {}
        for row, word in enumerate(words):
            text = SPACE + word.replace(" ", SPACE)
            for unit in [text] if len(text) <= MAX_RELAXED else self._cut(text):
                if unit.startswith(SPACE + SPACE) or len(unit) > MAX_RELAXED:
                    merged[len(units)] = [i for part in merge_pairs(unit, self.model.scores)[0] for i in self._part_ids(part)]
                units.append(unit)
                owners.append(row)
        plain = [n for n in range(len(units)) if n not in merged]
        relaxed = [self._relax([units[n] for n in plain[i:i + WORDS_AT_ONCE]])
                   for i in range(0, max(1, len(plain)), WORDS_AT_ONCE)]
        ids, counts = (np.concatenate(part) for part in zip(*relaxed))
        unit_counts = np.array([len(merged.get(n, ())) for n in range(len(units))], np.int64)
        unit_counts[plain] = counts
        unit_starts = np.cumsum(unit_counts) - unit_counts
        flat = np.zeros(int(unit_counts.sum()), np.int64)
        flat[ranges(unit_starts[plain], counts)] = ids
        for n, own in merged.items():
            flat[unit_starts[n]:unit_starts[n] + len(own)] = own
        # The units of a word lie one after another.
        all_counts = np.bincount(owners, weights=unit_counts, minlength=len(words)).astype(np.int64)
        starts = np.cumsum(all_counts) - all_counts
        self.starts = np.concatenate([self.starts, starts + len(self.ids)])
        self.counts = np.concatenate([self.counts, all_counts])
        self.ids = np.concatenate([self.ids, flat])

    def _cut(self, text: str) -> list[str]:
        """Cut a long string where no merge can cross: between characters that stand side by side in no piece.

        Text without spaces, such as Chinese or Japanese, falls into short units this way.
        """
        codes = self.char_codes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.int64)
        pairs = codes[:-1] << 16 | codes[1:]
        at = np.minimum(np.searchsorted(self.neighbours, pairs), len(self.neighbours) - 1)
        cuts = (np.flatnonzero(self.neighbours[at] != pairs) + 1).tolist()
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]

    def _part_ids(self, part: str) -> list[int]:
        known = self.model.ids.get(part, self.model.size)
        return [known] if known < self.model.size else [self.model.byte_ids[b] for b in part.encode()]

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pair = a * len(self.model.rank) + b
        slot = (pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - ANSWER_BITS)).astype(np.int64)
        apart = self.answers[slot]
        new = np.flatnonzero(self.asked[slot] != pair)
        if len(new):
            apart[new] = self.model.stay_apart(a[new], b[new])
            # Pair and answer are written alike, so where two pairs meet the same one wins both.
            self.asked[slot[new]], self.answers[slot[new]] = pair[new], apart[new]
        return apart

    def _relax(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and the number of ids of each word."""
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        text = "\0".join(words) + "\0"
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = self.char_codes[points]
        lengths = np.array([len(w) for w in words], np.int64)
        first = np.cumsum(lengths + 1) - lengths - 1
        codes[first + lengths] = 0
        offset = np.arange(len(codes)) - np.repeat(first, lengths + 1)

        # The suffix array, and the range in it where each piece occurs.
        padded = np.concatenate([codes, np.zeros(self.width, np.uint16)]).astype(">u2")
        order = sort_suffixes(codes, self.width)
        suffixes = self._keys(np.lib.stride_tricks.sliding_window_view(padded, self.width)[order])
        begin = np.searchsorted(suffixes, self.low)
        occurrences = np.searchsorted(suffixes, self.high, side="right") - begin
        start = order[ranges(begin, occurrences)]
        piece = np.repeat(self.piece_ids, occurrences)
        length = np.repeat(self.piece_lengths, occurrences)
        # A character without a piece is an edge of its own.
        alone = np.ones(len(codes), bool)
        alone[start[length == 1]] = False
        alone = np.flatnonzero(alone & (codes > 0))
        start = np.concatenate([start, alone])
        piece = np.concatenate([piece, np.full(len(alone), self.model.size)])
        length = np.concatenate([length, np.ones(len(alone), np.int64)])

        # Edges by the position in the word where they end, longer ones first.
        place = (offset[start] + length) * (self.width + 1) + self.width - length
        by_place = np.argsort(place.astype(np.uint16), kind="stable")
        start, piece, length, place = start[by_place], piece[by_place], length[by_place], place[by_place]
        last = np.full(len(codes) + 1, -1)  # the piece that ends before each position
        size = np.zeros(len(codes) + 1, np.int64)
        groups = np.flatnonzero(np.diff(place, prepend=-1))
        for low, high in zip(groups.tolist(), [*groups[1:].tolist(), len(place)]):
            s, p = start[low:high], piece[low:high]
            reach = s + length[low]
            free = last[reach] < 0
            s, p, reach = s[free], p[free], reach[free]
            inner = offset[s] > 0
            right = np.ones(len(s), bool)
            right[inner] = (last[s[inner]] >= 0)
            check = np.flatnonzero(inner & right)
            right[check] = self._stay_apart(last[s[check]], p[check])
            last[reach[right]], size[reach[right]] = p[right], length[low]

        # Walk back from the end of every word.
        chosen = np.zeros(len(codes) + 1, bool)
        at, floor = first + lengths, first
        while len(at):
            chosen[at] = True
            at = at - size[at]
            at, floor = at[at > floor], floor[at > floor]
        ends = np.flatnonzero(chosen)
        ids = last[ends]
        counts = np.bincount(np.searchsorted(first, ends, side="left") - 1, minlength=len(words))
        odd = np.flatnonzero(ids >= self.model.size)
        if len(odd):  # characters without a piece become their UTF-8 bytes
            expansion = {int(e): [self.model.byte_ids[b] for b in chr(points[ends[e] - 1]).encode("utf-8", "replace")]
                         for e in odd}
            widths = np.ones(len(ids), np.int64)
            widths[odd] = [len(expansion[int(e)]) for e in odd]
            owner = np.searchsorted(first, ends, side="left") - 1
            counts = np.bincount(owner, weights=widths, minlength=len(words)).astype(np.int64)
            spread = np.repeat(ids, widths)
            at = np.cumsum(widths) - widths
            for e, own in expansion.items():
                spread[at[e]:at[e] + len(own)] = own
            ids = spread
        return ids, counts


def split_words(text: str) -> list[str]:
    """Cut a text before each run of spaces; the first space of every word is left out.

    No piece holds a space after another character, so merging never joins two words.
    """
    text = text.replace(SPACE, " ")
    if "  " in text or text[0] == " ":
        return [word[1:] for word in re.findall(" +[^ ]*", " " + text)]
    return text.split(" ")


def decode(ids: list[int], surfaces: list[bytes]) -> str:
    """Text of a sequence of ids, without the dummy prefix."""
    text = b"".join(map(surfaces.__getitem__, ids)).decode("utf-8", "replace")
    return text[1:] if text.startswith(" ") else text


def encode_documents(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text",
                     verify: bool = False) -> DataFrame:
    """Piece ids of every text.

    Returns ``id_column``, ``n_pieces`` (long) and ``piece_ids`` (array of int); with
    ``verify`` also ``restored``, true if decoding the ids gives the text back. A NULL or
    empty text has no ids. Repeated rows stay repeated; other columns play no part.
    """
    model = PieceModel.load(model_path)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    field = docs.schema[id_column]
    schema = T.StructType([field, T.StructField("n_pieces", T.LongType()),
                           T.StructField("piece_ids", T.ArrayType(T.IntegerType(), False))]
                          + [T.StructField("restored", T.BooleanType())] * verify)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in steps(batches, "text"):
            texts = batch.column(1).to_pylist()
            ids, counts = encoder.encode(texts)
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            columns = [batch.column(0), pa.array(counts),
                       pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))]
            if verify:
                columns.append(pa.array([
                    decode(ids[a:b].tolist(), shared.value.surfaces) == (text or "").replace(SPACE, " ")
                    for text, a, b in zip(texts, offsets, offsets[1:])]))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(F.col(id_column), F.col(text_column).alias("text")).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, model_path: str, id_column: str = "doc_id") -> DataFrame:
    """Texts of piece ids: ``id_column`` and ``text``; NULL ids give NULL."""
    surfaces = PieceModel.load(model_path).surfaces
    schema = T.StructType([encoded.schema[id_column], T.StructField("text", T.StringType())])

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids is None else decode(ids, surfaces) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=schema.names)

    return encoded.select(id_column, "piece_ids").mapInArrow(restore, schema)
