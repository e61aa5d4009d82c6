"""Text as numbered pieces of a public SentencePiece vocabulary, and back.

The most probable split of a text into pieces is found by Viterbi's algorithm. The
pieces that begin at a place are read off a double-array trie. A space belongs to
the word after it, and no piece goes on from a word into the next space, so each
distinct word is split once for all its occurrences, and all words are split side
by side in numpy. A task remembers the words that it has split, within a limit. Characters that no piece covers become pieces of single bytes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagstats.llm.columns import with_computed
from tagstats.llm.words import contains, hash_spans, text_slices

MARKER = "▁"
SPACE = 32
UNKNOWN_PENALTY = 10.0
NO_PIECE = -1
SLICE_BYTES = 2 << 20
REMEMBERED_WORDS = 1 << 19


@dataclass
class PieceModel:
    """Bytes and score of each piece, with spaces for markers; ``byte_pieces`` are the
    numbers of the pieces for single bytes. The last three arrays are the trie."""

    data: np.ndarray
    offsets: np.ndarray
    scores: np.ndarray
    byte_pieces: np.ndarray
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray


def double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A trie of ``words`` as (base, check, number): from state ``s``, byte ``b`` leads to
    ``t = base[s] + b`` if ``check[t] == s``; ``number[t]`` is that of the word ending there."""
    ordered = sorted(words)
    links: dict[int, int] = {}
    bases: dict[int, int] = {}
    ends: dict[int, int] = {}
    taken, free_from, crowded_to, todo = {0}, 257, 257, [(0, 0, len(ordered), 0)]
    while todo:
        state, begin, end, depth = todo.pop()
        while begin < end and len(ordered[begin]) == depth:
            ends[state] = words[ordered[begin]]
            begin += 1
        branches, at = [], begin
        while at < end:
            byte, first = ordered[at][depth], at
            while at < end and ordered[at][depth] == byte:
                at += 1
            branches.append((byte, first, at))
        if not branches:
            continue
        while free_from in taken:
            free_from += 1
        # One branch fits into any gap; several are looked for where gaps are wide.
        start = (free_from if len(branches) == 1 else max(free_from, crowded_to)) - branches[0][0]
        tries = 0
        while any(start + byte in taken for byte, _, _ in branches):
            start, tries = start + 1, tries + 1
        if len(branches) > 1:
            crowded_to += tries // 4
        bases[state] = start
        for byte, first, last in branches:
            taken.add(start + byte)
            links[start + byte] = state
            todo.append((start + byte, first, last, depth + 1))
    room = max(taken) + 257
    base, check, number = np.zeros(room, np.int32), np.full(room, -1, np.int32), np.full(room, NO_PIECE, np.int32)
    for array, values in ((base, bases), (check, links), (number, ends)):
        array[list(values)] = list(values.values())
    return base, check, number


def load_piece_model(path: str) -> PieceModel:
    """Read a SentencePiece model file. Vocabularies of merges have ranks for scores;
    Zipf's law turns rank r into a log probability of ``-log(r + 1)`` and a constant."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    kinds = model.SentencePiece
    merges = model.trainer_spec.model_type == proto.TrainerSpec.BPE
    constant = math.log(sum(1 / (i + 1) for i in range(len(model.pieces))))
    texts, scores, words, byte_pieces = [], [], {}, None
    for i, piece in enumerate(model.pieces):
        text = piece.piece.replace(MARKER, " ").encode()
        if piece.type == kinds.BYTE:
            text = bytes([int(piece.piece[3:5], 16)])
            byte_pieces = np.zeros(256, np.int32) if byte_pieces is None else byte_pieces
            byte_pieces[text[0]] = i
        elif piece.type in (kinds.NORMAL, kinds.USER_DEFINED):
            if b" " in text.lstrip(b" "):
                raise ValueError(f"piece {i} goes on after a word's end")
            words[text] = i
        else:
            text = b""
        texts.append(text)
        scores.append(-math.log(1 - piece.score) - constant if merges else piece.score)
    if byte_pieces is None:
        raise ValueError("the vocabulary has no pieces for single bytes")
    return PieceModel(
        np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), np.array(scores), byte_pieces, *double_array(words)
    )


def split_words(model: PieceModel, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of all words in turn, and where each word's pieces begin."""
    ordinary = np.setdiff1d(model.piece[model.piece >= 0], [NO_PIECE])
    unknown = (model.scores[ordinary].min() if len(ordinary) else 0.0) - UNKNOWN_PENALTY
    sizes = ends - starts
    node = np.cumsum(sizes + 1) - sizes - 1  # a word of n bytes has n + 1 places
    total = int((sizes + 1).sum())
    best, back, piece = np.full(total, -np.inf), np.zeros(total, np.int32), np.full(total, NO_PIECE, np.int32)
    best[node] = 0
    order = np.argsort(-sizes, kind="stable")
    long_enough = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0)) + 1), side="left")
    padded = np.append(data, np.uint8(0))
    lead = np.array([1] * 192 + [2] * 32 + [3] * 16 + [4] * 16)

    def relax(at: np.ndarray, length: np.ndarray | int, score: np.ndarray, name: np.ndarray | int) -> None:
        to = at + length
        reached = best[at] + score
        better = reached > best[to]
        to = to[better]
        best[to] = reached[better]
        back[to] = length[better] if isinstance(length, np.ndarray) else length
        piece[to] = name[better] if isinstance(name, np.ndarray) else name

    for place in range(len(long_enough) - 1):
        live = order[: long_enough[place]]
        byte = starts[live] + place
        live = live[(padded[byte] & 0xC0) != 0x80]
        byte, at, left = starts[live] + place, node[live] + place, sizes[live] - place
        width = np.minimum(lead[padded[byte]], left)
        whole = np.zeros(len(live), bool)
        on, state, length = np.arange(len(live)), np.zeros(len(live), np.int32), 0
        while len(on):
            step = model.base[state] + padded[byte[on] + length]
            right = model.check[step] == state
            on, state, length = on[right], step[right], length + 1
            number = model.piece[state]
            ends_here = number >= 0
            relax(at[on[ends_here]], length, model.scores[number[ends_here]], number[ends_here])
            whole[on[ends_here]] |= width[on[ends_here]] == length
            more = left[on] > length
            on, state = on[more], state[more]
        bare = ~whole
        relax(at[bare], width[bare], np.full(int(bare.sum()), unknown), NO_PIECE)

    result = np.full(total, NO_PIECE, np.int32)
    here, word = node + sizes, np.arange(len(sizes))
    while len(here):
        moving = here > node[word]
        here, word = here[moving], word[moving]
        known = piece[here] >= 0
        result[here[known]] = piece[here[known]]
        bare, owner = here[~known], word[~known]
        for i in range(int(back[bare].max(initial=0))):
            some = back[bare] > i
            at = bare[some] - i
            result[at] = model.byte_pieces[data[starts[owner[some]] + at - node[owner[some]] - 1]]
        here = here - back[here]
    kept = np.concatenate([[0], np.cumsum(result >= 0)])
    return result[result >= 0], np.append(kept[node], kept[-1])


def _gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of consecutive runs, one run after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


class SplitWords:
    """The pieces of words already split. Word ``i`` by ascending hash has the pieces from
    ``starts[i]``, ``sizes[i]`` of them. Beyond the limit, only the words last asked for are kept."""

    def __init__(self) -> None:
        self.hashes, self.pieces = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def find(self, model: PieceModel, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The places, in the order of this table, of words given by ascending distinct hashes; new ones are split."""
        new = ~contains(self.hashes, hashes)
        if len(self.hashes) + int(new.sum()) > REMEMBERED_WORDS:
            self._keep(np.searchsorted(self.hashes, hashes[~new]))
        pieces, bounds = split_words(model, data, starts[new], ends[new])
        every = np.concatenate([self.hashes, hashes[new]])
        order = np.argsort(every, kind="stable")
        self.hashes = every[order]
        self.starts = np.concatenate([self.starts, (bounds[:-1] + len(self.pieces)).astype(np.int32)])[order]
        self.sizes = np.concatenate([self.sizes, np.diff(bounds).astype(np.int32)])[order]
        self.pieces = np.concatenate([self.pieces, pieces])
        return np.searchsorted(self.hashes, hashes)

    def _keep(self, places: np.ndarray) -> None:
        self.hashes, self.sizes = self.hashes[places], self.sizes[places]
        self.pieces = self.pieces[_gather(self.starts[places], self.sizes)]
        self.starts = (np.cumsum(self.sizes) - self.sizes).astype(np.int32)


def encode_texts(documents: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """The documents with ``pieces``, the numbers of the pieces of each whole text.

    As is usual for these vocabularies, a space is put before the text. Empty texts
    have no pieces and null texts null. No other character is changed.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    words = SplitWords()  # each task has its own

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        numbers, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for _, data, offsets in text_slices(batch.column(text), SLICE_BYTES):
            filled = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][filled], np.uint8(SPACE))
            offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
            begins = data == SPACE
            begins[1:] &= data[:-1] != SPACE
            begins[offsets[:-1][filled]] = True
            starts = np.flatnonzero(begins)
            ends = np.append(starts[1:], len(data))[: len(starts)]
            hashes, first, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
            which = words.find(shared.value, hashes, data, starts[first], ends[first])[which]
            sizes = words.sizes[which]
            numbers.append(words.pieces[_gather(words.starts[which], sizes)])
            counts.append(np.diff(np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, offsets)]))
        places = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
        missing = batch.column(text).is_null()
        return [pa.ListArray.from_arrays(pa.array(places), pa.array(np.concatenate(numbers)), mask=missing)]

    return with_computed(documents, "pieces array<int>", compute)


def decode_pieces(encoded: DataFrame, model: PieceModel, decoded: str = "decoded") -> DataFrame:
    """The rows with the text that their ``pieces`` spell, in the column ``decoded``."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        known, texts = shared.value, []
        lengths = np.diff(known.offsets)
        for pieces in batch.column("pieces"):
            if not pieces.is_valid:
                texts.append(None)
                continue
            numbers = pieces.values.to_numpy()
            data = known.data[_gather(known.offsets[numbers], lengths[numbers])].tobytes()
            texts.append(data.removeprefix(b" ").decode(errors="replace"))
        return [pa.array(texts, pa.string())]

    return with_computed(encoded, f"`{decoded}` string", compute)
