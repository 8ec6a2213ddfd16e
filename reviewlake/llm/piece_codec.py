"""Exact encoding and decoding with a SentencePiece model of the merge (BPE) type.

Merging turns a text into the one sequence of pieces in which every two neighbours, joined and merged
again on their own, come out as the same two pieces. So a text is encoded from its end: take the
longest piece that ends there and fits the piece after it, go on before it, and fall back to a shorter
piece where nothing fits. Every place is given up at most once, which bounds the work by the length.
"""

from __future__ import annotations

import codecs
import functools
import itertools
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space inside pieces
CACHED_WORDS = 1 << 19
LONGEST_CACHED = 64


def _one_by_one(error: UnicodeError) -> tuple[str, int]:
    """Each byte that belongs to no character becomes one replacement character."""
    return "�", error.start + 1


codecs.register_error("reviewlake.one_by_one", _one_by_one)


class PieceCodec:
    """Encodes and decodes as the sentencepiece library does with the same model, without begin and end ids.

    The model must be of the merge type, spell unknown characters in bytes and leave texts as they are,
    but for a space put before them.
    """

    def __init__(self, model_file: str):
        import ahocorasick
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        rules, kinds = model.normalizer_spec, proto.ModelProto.SentencePiece
        plain = rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
        if model.trainer_spec.model_type != proto.TrainerSpec.BPE or not model.trainer_spec.byte_fallback or not plain:
            raise ValueError(f"{model_file} is not a merge-type model with byte fallback and plain texts")
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces):
            raise ValueError(f"{model_file} has pieces of its user's own or unused ones")

        self.scores = {p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.byte_ids = [0] * 256
        self.surfaces = []  # what each id adds to a decoded text
        for i, p in enumerate(model.pieces):
            if p.type == kinds.BYTE:
                value = int(p.piece[3:5], 16)
                self.byte_ids[value] = i
                self.surfaces.append(bytes([value]))
            elif p.type == kinds.NORMAL:
                self.surfaces.append(p.piece.replace(SPACE, " ").encode())
            else:
                self.surfaces.append(model.trainer_spec.unk_surface.encode() if p.type == kinds.UNKNOWN else b"")
        self.silent = {i for i, surface in enumerate(self.surfaces) if not surface}
        self.spaced = {i for p, i in self.ids.items() if p.startswith(SPACE)}

        self.matches = ahocorasick.Automaton()
        for piece in self.scores:
            self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        # No merge joins characters that stand side by side in no piece, so texts are cut between words,
        # and words between such characters. Most parts come again and are looked up.
        self.pairs = {piece[i : i + 2] for piece in self.scores for i in range(len(piece) - 1)}
        inner = any(SPACE in piece.lstrip(SPACE) for piece in self.scores)
        self.words = re.compile("(?s).+" if inner else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.stays = functools.lru_cache(CACHED_WORDS)(self._stays)
        self.shorter = functools.lru_cache(CACHED_WORDS)(self._shorter)

    def _stays(self, *pieces: str) -> bool:
        """Whether merging the joined pieces from single characters gives the same pieces again."""
        symbols = list("".join(pieces))
        while len(symbols) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols == list(pieces)

    def _shorter(self, piece: str) -> str | None:
        """The next shorter piece, or single character, at the end of ``piece``."""
        return next((piece[i:] for i in range(1, len(piece)) if piece[i:] in self.scores or i == len(piece) - 1), None)

    def _merged(self, text: str) -> list[str]:
        """The pieces of ``text``, found from its end by backtracking."""
        # Of the matches that end at one place the longest comes first, so it is the one that stays here.
        longest = dict(reversed(list(self.matches.iter(text))))
        failed = bytearray(len(text) // 8 + 1)  # a bit for every place before which nothing fits
        found: list[str] = []
        at = len(text)
        piece = longest.get(at - 1) or text[-1:]
        while at:
            if piece is None:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at += len(piece)
                piece = self.shorter(piece)
                continue
            start = at - len(piece)
            if not failed[start >> 3] >> (start & 7) & 1 and self.stays(piece, *found[-1:]):
                found.append(piece)
                at = start
                piece = longest.get(at - 1) or text[at - 1 : at]
            else:
                piece = self.shorter(piece)
        return found[::-1]

    def _cached(self, cache: dict[str, bytes], text: str, encode) -> bytes:
        ids = cache.get(text)
        if ids is None:
            ids = encode(text)
            if len(text) <= LONGEST_CACHED:
                if len(cache) >= CACHED_WORDS:
                    cache.clear()
                cache[text] = ids
        return ids

    def _part_ids(self, part: str) -> bytes:
        ids = array("i")
        for piece in self._merged(part):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.byte_ids[b] for b in piece.encode())
        return ids.tobytes()

    def _word_ids(self, word: str) -> bytes:
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.pairs]
        parts = [word[i:j] for i, j in zip([0, *cuts], [*cuts, len(word)])]
        return b"".join([self._cached(self.parts, part, self._part_ids) for part in parts])

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as 4-byte integers; none for a null or empty one."""
        if not text:
            return b""
        words = self.words.findall(SPACE + text.replace(" ", SPACE))
        return b"".join([self.known.get(word) or self._cached(self.known, word, self._word_ids) for word in words])

    def decode(self, ids: list[int]) -> str:
        """The text that ids spell, without the space that encoding put before it."""
        if not self.silent.isdisjoint(ids):  # bytes on both sides of a silent id make no character together
            parts = [list(part) for silent, part in itertools.groupby(ids, self.silent.__contains__) if not silent]
        else:
            parts = [ids]
        text = "".join([b"".join(map(self.surfaces.__getitem__, part)).decode("utf-8", "reviewlake.one_by_one") for part in parts])
        return text[1:] if parts and parts[0] and parts[0][0] in self.spaced else text


@functools.cache
def _codec(name: str) -> PieceCodec:
    from pyspark import SparkFiles

    return PieceCodec(SparkFiles.get(name))


def _shipped(model_file: str) -> str:
    SparkSession.getActiveSession().sparkContext.addFile(model_file)
    return os.path.basename(model_file)


def piece_ids(text: Column, model_file: str) -> Column:
    """The ids of each whole text as ``array<int>``; a null or empty text has none.

    The model file is sent to the executors, which need no copy of their own.
    """
    name = _shipped(model_file)

    def encoded(texts: pa.Array) -> pa.Array:
        codec = _codec(name)
        rows = [codec.encode(t.as_py()) for t in texts]
        ends = np.cumsum([0] + [len(r) // 4 for r in rows])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    return F.arrow_udf(encoded, "array<int>")(text)


def text_of_pieces(ids: Column, model_file: str) -> Column:
    """The text that each ``array<int>`` of ids spells; null and empty arrays give an empty text."""
    name = _shipped(model_file)

    def decoded(rows: pa.Array) -> pa.Array:
        codec = _codec(name)
        return pa.array([codec.decode(row.values.to_numpy().tolist() if row.is_valid else []) for row in rows], pa.string())

    return F.arrow_udf(decoded, "string")(ids)
