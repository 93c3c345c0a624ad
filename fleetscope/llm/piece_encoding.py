"""SentencePiece BPE encoding and decoding without running merge queues.

A merge-type encoding is valid exactly when every pair of neighbouring tokens
is: merging the characters of the two tokens again must give the same two
tokens. The encoder therefore walks a text from the left, looks up the longest
vocabulary piece at each position, checks it against the token before it, and
backtracks to shorter pieces when no compatible continuation exists. Positions
from which the rest of the text could not be encoded are remembered, so none
is tried twice.

Whether two tokens are compatible follows from how each of them is merged from
its characters: they are, unless at some point their touching ends would merge
before either grows.

No piece holds a word mark after another character, so a text splits at its
spaces into units that are encoded on their own and remembered.
"""

from __future__ import annotations

import functools
import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.tables import load_text_table, tokenizer_path, with_text_columns

MARK = "▁"
# Piece types of the model file.
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
# Units, and pairs of tokens, that a worker remembers.
REMEMBERED_UNITS = 300_000
_UNIT = re.compile(" +[^ ]*")
# Ends the steps by which a part of a piece grows.
_GROWN = [(-np.inf, "")]


def _growth(part: str, steps: list[tuple[float, str]]) -> list[tuple[float, str]]:
    """Steps (score, part) at which a part grows, each with the lowest score
    of the merges that must come before it is reached."""
    out, lowest = [], np.inf
    for score, after in steps:
        lowest = min(lowest, score)
        if after != part:
            out.append((lowest, after))
            part, lowest = after, np.inf
    return out + _GROWN


class PieceEncoder(dict):
    """Encodes units (a run of spaces and the word after it) to id bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as spm

        proto = spm.ModelProto()
        proto.ParseFromString(model)
        norm = proto.normalizer_spec
        if (proto.trainer_spec.model_type != 2 or norm.precompiled_charsmap
                or norm.remove_extra_whitespaces or not norm.add_dummy_prefix
                or any(p.type == USER_DEFINED for p in proto.pieces)):
            raise ValueError("only BPE models with identity normalisation are supported")
        self.scores, self.ids, self.bytes_ids = {}, {}, {}
        self.surface = []
        for i, p in enumerate(proto.pieces):
            self.surface.append(p.piece.replace(MARK, " ").encode() if p.type == NORMAL else b"")
            if p.type == NORMAL:
                if MARK in p.piece.lstrip(MARK):
                    raise ValueError(f"piece {p.piece!r} spans two words")
                self.scores[p.piece], self.ids[p.piece] = p.score, i
            elif p.type == BYTE:
                value = int(p.piece[1:-1], 16)
                self.bytes_ids[value] = i
                self.surface[i] = bytes([value])
            elif p.type == UNKNOWN:
                self.unknown = i
                self.surface[i] = proto.trainer_spec.unk_surface.encode()
        self.id_bytes = {piece: np.int32(i).tobytes() for piece, i in self.ids.items()}
        self.compatible: dict[tuple[str, str], bool] = {}
        self.older: dict[str, bytes] = {}
        # How the first and the last part of each piece grow while it is merged.
        self.starts: dict[str, list[tuple[float, str]]] = {}
        self.ends: dict[str, list[tuple[float, str]]] = {}
        for piece in self.scores:
            parts, steps = self.merged(piece)
            if parts == [piece]:
                self.starts[piece] = _growth(piece[0], [(score, first) for score, first, _ in steps])
                self.ends[piece] = _growth(piece[-1], [(score, last) for score, _, last in steps])
        self.pieces = ahocorasick.Automaton()
        # The longest piece that each beginning of a piece starts with.
        self.longest: dict[str, str | None] = {}
        for piece in self.starts:
            self.pieces.add_word(piece, None)
            known = None
            for n in range(1, len(piece) + 1):
                known = piece[:n] if piece[:n] in self.starts else known
                self.longest[piece[:n]] = known
        self.shorter = {piece: self.longest.get(piece[:-1]) for piece in self.starts}
        self.most = max(map(len, self.starts))

    def merged(self, text: str) -> tuple[list[str], list[tuple[float, str, str]]]:
        """Merge the characters of a short text by score, leftmost first. Returns
        the parts that remain, and each merge's score, first and last part."""
        parts, steps = list(text), []
        while len(parts) > 1:
            score, left = max((self.scores.get(parts[i] + parts[i + 1], -np.inf), -i)
                              for i in range(len(parts) - 1))
            if score == -np.inf:
                break
            parts[-left:2 - left] = [parts[-left] + parts[1 - left]]
            steps.append((score, parts[0], parts[-1]))
        return parts, steps

    def fits(self, left: str, right: str) -> bool:
        """Whether two tokens stay as they are when merged again together.

        Lets both grow, highest score first and the left one on ties, until
        the parts that touch would merge before either grows.
        """
        ends, starts = iter(self.ends.get(left, _GROWN)), iter(self.starts.get(right, _GROWN))
        end, start = left[-1], right[0]
        (of_left, next_end), (of_right, next_start) = next(ends), next(starts)
        while True:
            across = self.scores.get(end + start)
            if across is not None and across > of_left and across >= of_right:
                return False
            if of_left < of_right:
                start = next_start
                of_right, next_start = next(starts)
            elif next_end:
                end = next_end
                of_left, next_end = next(ends)
            else:
                return True

    def longest_at(self, text: str, at: int) -> str:
        """The longest piece at a position, or the character if there is none."""
        ahead = text[at:at + self.most]
        return self.longest.get(ahead[:self.pieces.longest_prefix(ahead)]) or text[at]

    def tokens(self, text: str) -> list[str]:
        """The tokens of a unit; characters without a piece stay single."""
        compatible = self.compatible
        path: list[str] = []
        failed = set()
        at, last = 0, None
        piece = self.longest_at(text, 0)
        while True:
            after = at + len(piece)
            fits = after not in failed
            if fits and last is not None:
                fits = compatible.get((last, piece))
                if fits is None:
                    if len(compatible) >= REMEMBERED_UNITS:
                        compatible.clear()
                    fits = compatible[last, piece] = self.fits(last, piece)
            if fits:
                path.append(piece)
                if after == len(text):
                    return path
                at, last = after, piece
                piece = self.longest_at(text, at)
                continue
            piece = self.shorter.get(piece)
            while piece is None:
                failed.add(at)
                at -= len(last)
                piece = self.shorter.get(path.pop())
                last = path[-1] if path else None

    def spelled(self, token: str) -> bytes:
        """Id bytes of a character without a piece."""
        ids = [self.bytes_ids[b] for b in token.encode()] if self.bytes_ids else [self.unknown]
        return np.array(ids, dtype=np.int32).tobytes()

    def __missing__(self, unit: str) -> bytes:
        out = self.older.get(unit)
        if out is None:
            known = self.id_bytes
            out = b"".join([known.get(token) or self.spelled(token)
                            for token in self.tokens(unit.replace(" ", MARK))])
        if len(unit) <= 64:
            if len(self) >= REMEMBERED_UNITS // 2:
                # Units in use come back from the older half; the others go.
                self.older = dict(self)
                self.clear()
            self[unit] = out
        return out

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, without begin and end ids."""
        if not text:
            return np.empty(0, np.int32)
        units = _UNIT.findall(" " + text.replace(MARK, " "))
        return np.frombuffer(b"".join(map(self.__getitem__, units)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, without the space put before the first word."""
        raw = b"".join(map(self.surface.__getitem__, ids.tolist()))
        return raw.removeprefix(b" ").decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_texts(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add `ids` (array<int>) and `decoded` (string) for column `text`.

    The ids are those of the sentencepiece library without begin and end ids;
    `decoded` is the text that the ids stand for. A null or empty text has no
    ids and decodes to the empty string. Repeated rows are encoded alike, and
    other columns pass through; columns named `ids` or `decoded` are replaced.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def compute(texts: list) -> list[pa.Array]:
        encoder = _encoder(model)
        ids = [encoder.encode(t or "") for t in texts]
        offsets = np.zeros(len(ids) + 1, np.int32)
        np.cumsum([len(x) for x in ids], out=offsets[1:])
        values = pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32))
        return [pa.ListArray.from_arrays(pa.array(offsets), values),
                pa.array([encoder.decode(x) for x in ids], pa.string())]

    fields = [T.StructField("ids", T.ArrayType(T.IntegerType())),
              T.StructField("decoded", T.StringType())]
    return with_text_columns(docs, text, fields, compute)


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's token count, with digests of its ids and decoded text."""
    docs = load_text_table(spark, tables).select("doc_id", "text")
    encoded = encode_texts(docs, tokenizer_path("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
