"""SentencePiece encoding and decoding with a table of last tokens.

The encoder never runs the merge loop over a text.  For every prefix of a run
of characters it stores the one token that ends the prefix's encoding:

* an Aho-Corasick automaton lists the vocabulary pieces that end at a position;
* a piece is the right one exactly if it is *compatible* with the last token of
  the prefix before it, which means that merging the two pieces' characters
  gives back these two pieces.

Walking the table backwards from the end of the run gives the ids.  The work
grows linearly with the length of the run, so a megabyte without a blank is as
cheap per character as ordinary prose.

A text is cut into runs only where no vocabulary piece can reach across, so
runs are independent and frequent ones are kept in a bounded cache.
"""

from __future__ import annotations

import hashlib
import os
import re
import string
from itertools import chain

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.llm.arrow import TEXT_ROWS, map_rows
from retailspark.sources.tables import read_table

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
CACHE_RUNS = 400_000
CACHED_RUN_CHARS = 64


class PieceCodec:
    """Encoder and decoder for one SentencePiece BPE model with byte fallback."""

    def __init__(self, model_path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_path, "rb") as f:
            model.ParseFromString(f.read())
        norm = model.normalizer_spec
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not model.trainer_spec.byte_fallback:
            raise ValueError("only models with identity normalisation and byte fallback are supported")
        self.dummy_prefix = norm.add_dummy_prefix
        self.ids: dict[str, int] = {}
        self.score: dict[str, float] = {}
        self.byte_ids = [0] * 256
        self.surface: list[bytes] = []
        self.end_id = model.trainer_spec.eos_id
        automaton = ahocorasick.Automaton()
        for i, p in enumerate(model.pieces):
            if p.type == BYTE:
                value = int(p.piece[3:5], 16)
                self.byte_ids[value] = i
                self.surface.append(bytes([value]))
            elif p.type == NORMAL:
                self.ids[p.piece] = i
                self.score[p.piece] = p.score
                self.surface.append(p.piece.replace(SPACE, " ").encode())
                automaton.add_word(p.piece, p.piece)
            elif p.type == UNKNOWN:
                self.surface.append(" ⁇ ".encode())
            elif p.type == CONTROL:
                self.surface.append(b"")
            else:
                raise ValueError(f"piece type {p.type} is not supported")
        automaton.make_automaton()
        self.automaton = automaton
        self.decimal = [str(i) for i in range(len(self.surface))]
        self.runs = self._run_pattern()
        self.compatible: dict[tuple[str, str], bool] = {}
        self.cache: dict[str, tuple[int, ...]] = {}

    def _run_pattern(self) -> re.Pattern:
        """Where a text may be cut: before a group of blanks, around line breaks,
        and between a word and a sign of punctuation.  The classes come from the
        vocabulary, so that no piece ever reaches across a cut."""
        pairs = {p[i:i + 2] for p in self.ids for i in range(len(p) - 1)}
        if any(p[1] == SPACE != p[0] for p in pairs):
            return re.compile(r"[\s\S]+")
        alone = "".join(c for c in "\n\r\t" if not any(c in p for p in pairs)) or SPACE
        signs = set(string.punctuation)
        while more := {p[0] for p in pairs if p[1] in signs} - signs - {SPACE}:
            signs |= more
        sign = re.escape("".join(sorted(signs)))
        word = f"[^{sign}{SPACE}{alone}]"
        return re.compile(f"{SPACE}+[{sign}]*{word}*|[{sign}]+{word}*|{word}+|[{alone}]+")

    def merge(self, text: str) -> list[str]:
        """Merge characters pair by pair, best score first, then leftmost."""
        parts, score = list(text), self.score
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                s = score.get(parts[i] + parts[i + 1])
                if s is not None and (best is None or s > best):
                    best, at = s, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, before: str, piece: str) -> bool:
        if len(self.compatible) >= CACHE_RUNS:
            self.compatible.clear()
        fits = self.merge(before + piece) == ([before, piece] if before else [piece])
        self.compatible[before, piece] = fits
        return fits

    def last_tokens(self, run: str) -> list[str]:
        """For each prefix of ``run``, the token that ends its encoding."""
        last: list[str] = [""] * len(run)
        known = self.compatible.get
        for end, piece in self.automaton.iter(run):
            if last[end]:
                continue
            start = end + 1 - len(piece)
            before = last[start - 1] if start else ""
            if start and not before:
                self._fill_unknown(run, last, start - 1)
                before = last[start - 1]
            fits = known((before, piece))
            if fits or (fits is None and self._fits(before, piece)):
                last[end] = piece
        self._fill_unknown(run, last, len(run) - 1)
        return last

    @staticmethod
    def _fill_unknown(run: str, last: list[str], to: int) -> None:
        """Characters that no piece ends at stand alone."""
        while to >= 0 and not last[to]:
            last[to] = run[to]
            to -= 1

    def encode_run(self, run: str) -> tuple[int, ...]:
        last = self.last_tokens(run)
        back: list[int] = []
        end = len(run)
        while end:
            piece = last[end - 1]
            known = self.ids.get(piece)
            if known is None:
                back.extend(self.byte_ids[b] for b in reversed(piece.encode()))
            else:
                back.append(known)
            end -= len(piece)
        return tuple(reversed(back))

    def encode(self, text: str | None, end: bool = True) -> list[int]:
        """Ids of ``text``; null counts as empty.  ``end`` adds the end id."""
        parts = []
        if text:
            cache = self.cache
            for run in self.runs.findall((SPACE if self.dummy_prefix else "") + text.replace(" ", SPACE)):
                ids = cache.get(run)
                if ids is None:
                    ids = self.encode_run(run)
                    if len(run) <= CACHED_RUN_CHARS:
                        if len(cache) >= CACHE_RUNS:
                            cache.clear()
                        cache[run] = ids
                parts.append(ids)
        out = list(chain.from_iterable(parts))
        if end:
            out.append(self.end_id)
        return out

    def decode(self, ids: list[int] | None) -> str:
        """Text of ``ids``; control ids give nothing, null gives empty text."""
        raw = b"".join(map(self.surface.__getitem__, ids or ()))
        if self.dummy_prefix and raw.startswith(b" "):
            raw = raw[1:]
        return raw.decode("utf-8", "replace")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id``, ``input_ids`` (array of int, end id included) per row of ``docs``.

    Null and empty texts give the end id alone.  Repeated rows stay repeated,
    other columns are not read, an empty table gives an empty result.
    """
    path = model_path or default_model()

    def make():
        codec = PieceCodec(path)
        return lambda doc_id, text: {"doc_id": doc_id, "input_ids": [codec.encode(t) for t in text]}

    return map_rows(docs.select("doc_id", "text"), make, "doc_id long, input_ids array<int>", TEXT_ROWS)


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` for rows of ``doc_id``, ``input_ids``."""
    path = model_path or default_model()

    def make():
        codec = PieceCodec(path)
        return lambda doc_id, ids: {"doc_id": doc_id, "text": [codec.decode(i) for i in ids]}

    return map_rows(encoded.select("doc_id", "input_ids"), make, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode every text, decode its ids, and return the digests of both.

    The ids stay inside the task: only their number, the digest of the decimal
    ids joined by one space, and the digest of the decoded text leave it.
    """
    path = model_path or default_model()

    def make():
        codec = PieceCodec(path)

        def step(doc_id, text):
            n, ids_sha, text_sha = [], [], []
            for t in text:
                ids = codec.encode(t)
                n.append(len(ids))
                joined = " ".join(map(codec.decimal.__getitem__, ids))
                ids_sha.append(hashlib.sha256(joined.encode()).hexdigest())
                text_sha.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            return {"doc_id": doc_id, "n_tokens": n, "ids_sha256": ids_sha, "decoded_sha256": text_sha}

        return step

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), make,
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and round-trip digests of every document."""
    return round_trip_digests(read_table(spark, sf_dir, "documents"))
