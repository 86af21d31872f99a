"""Exact SentencePiece (merge type) encoding by backtracking, and decoding.

A merge tokenizer's result is the one tokenisation in which every two adjacent
tokens survive being merged again from their characters.  The coder takes the
longest piece at each position (from an Aho-Corasick automaton), checks it
against the previous one, tries shorter pieces where they don't fit, and steps
back where none fits, with a bitfield of positions that are known to fail.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.llm.tables import pieces, read

SPACE = "▁"
_RUNS = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Words seen first are kept: frequent ones come early, and memory stays bounded.
MAX_CACHED = 400_000


class PieceCoder:
    """Encodes and decodes with the vocabulary of a SentencePiece merge model."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.begin, self.end = library.bos_id(), library.eos_id()
        special = {i for i in ids if library.is_control(i) or library.is_unknown(i) or library.is_unused(i)}
        self.names = [library.id_to_piece(i) for i in ids]
        byte_ids = {int(self.names[i][3:5], 16): i for i in ids if library.is_byte(i)}
        self.bytes = [b"" if i in special else self.names[i].replace(SPACE, " ").encode() for i in ids]
        for value, i in byte_ids.items():
            self.bytes[i] = bytes([value])
        self.byte_ids = byte_ids
        self.score = {self.names[i]: library.get_score(i) for i in ids if i not in special and not library.is_byte(i)}
        self.id = {name: i for i, name in enumerate(self.names) if name in self.score}
        # A character that only occurs inside longer pieces can still be merged.
        self.symbols = set(self.score) | {c for name in self.score for c in name}
        self.automaton = ahocorasick.Automaton()
        for name in self.symbols:
            self.automaton.add_word(name, name)
        self.automaton.make_automaton()
        self.neighbours = {name[i:i + 2] for name in self.score for i in range(len(name) - 1)}
        self.shorter: dict[str, str | None] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        self.parts: dict[str, bytes] = {}
        self.words = _Words(self)

    def merge(self, text: str) -> list[str]:
        """Merge characters, best score first and leftmost of equals, until no pair is a piece.

        Pairs wait in a heap, so that a long run of blanks takes little more
        than linear time.
        """
        size, tokens, waiting = len(text), list(text), []
        before, after = list(range(-1, size)), list(range(1, size + 1))

        def offer(left: int) -> None:
            if left >= 0 and after[left] < size:
                pair = tokens[left] + tokens[after[left]]
                if pair in self.score:
                    heappush(waiting, (-self.score[pair], left, pair))

        for i in range(size):
            offer(i)
        while waiting:
            _, left, pair = heappop(waiting)
            right = after[left]
            if not tokens[left] or right == size or tokens[left] + tokens[right] != pair:
                continue  # one of the two was merged with another since
            tokens[left], tokens[right] = pair, ""
            after[left] = after[right]
            before[after[right]] = left
            offer(before[left])
            offer(left)
        return [token for token in tokens if token]

    def compatible(self, left: str, right: str) -> bool:
        """True if ``left`` and ``right`` stay apart when their text is merged again."""
        found = self.merge(left + right) == ([left, right] if left else [right])
        if len(self.fits) < MAX_CACHED:
            self.fits[left, right] = found
        return found

    def next_shorter(self, token: str) -> str | None:
        if token not in self.shorter:
            self.shorter[token] = next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.symbols), None)
        return self.shorter[token]

    def backtrack(self, text: str) -> list[str]:
        """Tokenise ``text``; all its characters must occur in the vocabulary."""
        size, fits, compatible, shorter = len(text), self.fits, self.compatible, self.shorter
        longest = [""] * (size + 1)
        for end, name in self.automaton.iter(text):
            longest[end + 1 - len(name)] = name
        tokens: list[str] = []
        last, position, failed, token = "", 0, 0, longest[0]
        while position < size:
            end = position + len(token)
            if not failed >> end & 1:
                fit = fits.get((last, token))
                if compatible(last, token) if fit is None else fit:
                    tokens.append(token)
                    last, position, token = token, end, longest[end]
                    continue
            next_token = shorter[token] if token in shorter else self.next_shorter(token)
            if next_token is None:
                failed |= 1 << position
                next_token = tokens.pop()
                position -= len(next_token)
                last = tokens[-1] if tokens else ""
            token = next_token
        return tokens

    def encode_part(self, part: str) -> bytes:
        """Ids of text that no piece crosses at its ends, as little-endian unsigned 32-bit integers."""
        if not part.strip(SPACE):
            names = self.merge(part)  # pieces made of spaces share one score, so the order of merges decides
        elif self.symbols.issuperset(part):
            names = self.backtrack(part)
        else:  # unknown characters merge with nothing
            runs = (list(run) if unknown else self.backtrack("".join(run))
                    for unknown, run in groupby(part, lambda c: c not in self.symbols))
            names = [name for run in runs for name in run]
        ids = array("I")
        for name in names:
            if name in self.id:
                ids.append(self.id[name])
            else:
                ids.extend(self.byte_ids[b] for b in name.encode("utf-8", "surrogatepass"))
        return ids.tobytes()

    def encode(self, text: str | None) -> bytes:
        """All ids of ``text`` with the begin and end ids, as little-endian unsigned 32-bit integers."""
        begin, end = array("I", [self.begin]).tobytes(), array("I", [self.end]).tobytes()
        if not text:
            return begin + end
        if SPACE in text or "  " in text or text[0] == " " or text[-1] == " ":
            runs = [run[1:] for run in _RUNS.findall(SPACE + text.replace(" ", SPACE))]
        else:
            runs = text.split(" ")
        return begin + b"".join(map(self.words.__getitem__, runs)) + end

    def decode(self, ids: bytes) -> str:
        text = b"".join(map(self.bytes.__getitem__, array("I", ids))).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


class _Words(dict):
    """Ids of words that follow a space; texts are cut at spaces, which no piece holds inside."""

    def __init__(self, coder: PieceCoder):
        super().__init__()
        self.coder = coder

    def __missing__(self, word: str) -> bytes:
        text = SPACE + word
        if "\n" in word:
            cuts = [i for i in range(1, len(text)) if text[i - 1:i + 1] not in self.coder.neighbours]
        else:
            at = len(text.rstrip(".,;:!?*$%&#|"))
            cuts = [at] if at < len(text) and text[at - 1:at + 1] not in self.coder.neighbours else []
        known, out, start = self.coder.parts, b"", 0
        for end in (*cuts, len(text)):
            part = text[start:end]
            ids = known.get(part)
            if ids is None:
                ids = self.coder.encode_part(part)
                if len(known) < MAX_CACHED:
                    known[part] = ids
            out, start = out + ids, end
        if len(self) < MAX_CACHED:
            self[word] = out
        return out


@lru_cache(maxsize=2)
def coder_of(model: bytes) -> PieceCoder:
    return PieceCoder(model)


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; by default that of ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode each whole text and decode the ids again.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty and gives the begin and end ids alone.  Returns
    ``doc_id, ids`` (little-endian unsigned 32-bit integers)``, decoded``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_of(model)
        for batch in pieces(batches, "text"):
            ids = [coder.encode(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(coder.decode, ids), pa.string())],
                ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        encode, "doc_id long, ids binary, decoded string")


def encode_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    coded = encode_texts(read(spark, data_dir, "documents"), read_model(model_path))
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
