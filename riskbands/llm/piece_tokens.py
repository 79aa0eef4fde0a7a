"""Encode texts into SentencePiece BPE ids and decode them again.

Merging pairs by score gives each text one sequence of pieces, and each
prefix of the text one last piece.  A table of these last pieces is filled
from left to right: an automaton finds the pieces that end at a character,
and a piece is the prefix's last one if it may follow the last piece of the
shorter prefix before it, that is, if merging the two pieces' characters
gives back just these two.  The ids are then read from the table backwards.
The work is linear in the length of the text.

Pieces never reach from a word into the white space after it, so words are
encoded one by one and the frequent ones kept.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from riskbands.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space inside pieces
KEPT_WORDS = 400_000
KEPT_LENGTH = 40  # characters; texts without spaces are one long word
KEPT_PAIRS = 1_000_000
START = -1


class PieceEncoder:
    """Encoder and decoder for one BPE model with byte fallback, given as the model file's bytes."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.vocab_size())
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i)}
        self.bytes = {int(self.library.id_to_piece(i)[1:-1], 16): i for i in ids if self.library.is_byte(i)}
        self.pieces = {self.library.id_to_piece(i): i for i in ids if i not in special and not self.library.is_byte(i)}
        self.value = {i: self.library.get_score(i) for i in self.pieces.values()}
        self.score = {p: self.value[i] for p, i in self.pieces.items()}
        #: The last merge of each longer piece, and the scores of all pairs that make a piece.
        self.halves: dict[int, tuple[int, int]] = {}
        self.joined: dict[tuple[int, int], float] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.pieces.items():
            for cut in range(1, len(piece)):
                a, b = self.pieces.get(piece[:cut]), self.pieces.get(piece[cut:])
                if a is not None and b is not None:
                    self.joined[a, b] = self.score[piece]
            *_, parts = [[piece], *self.merges(piece)]
            if parts == [piece]:  # others can't come out of merging
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        joined = any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", p, re.DOTALL) for p in self.pieces)
        self.parts = re.compile(r"(?s).+" if joined else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.follows: dict[tuple[int, int], bool] = {}
        self.words: dict[str, tuple[list[int], str]] = {}

    def merges(self, text: str) -> Iterator[list[str]]:
        """Merge neighbours, the best score first and the leftmost of equals; notes a piece's last merge."""
        parts = list(text)
        while len(parts) > 1:
            best = max(((self.score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score),
                       default=None)
            if best is None:
                return
            i = -best[1]
            if len(parts) == 2:
                self.halves[self.pieces[text]] = self.pieces[parts[0]], self.pieces[parts[1]]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            yield parts

    def may_follow(self, first: int, second: int) -> bool:
        """Whether two pieces stay apart when their characters are merged anew.

        Their merges are undone, the latest first.  The pieces that then meet
        at the border must not make a piece that merges before the one undone.
        """
        key, found = (first, second), True
        undone, on_right = float("-inf"), False
        while first != START:
            score = self.joined.get((first, second))
            if score is not None and (score > undone or score == undone and on_right):
                found = False
                break
            a, b = self.halves.get(first), self.halves.get(second)
            if a is None and b is None:
                break
            if a is None or b is not None and self.value[second] <= self.value[first]:
                undone, on_right, second = self.value[second], True, b[0]
            else:
                undone, on_right, first = self.value[first], False, a[1]
        if len(self.follows) >= KEPT_PAIRS:
            self.follows.clear()
        self.follows[key] = found
        return found

    def encode_part(self, part: str) -> list[int]:
        """Ids of a part of a text that no piece reaches out of."""
        last: list[tuple[int, int] | None] = [None] * (len(part) + 1)
        last[0] = (START, 0)
        done, follows = 0, self.follows
        for end, piece in self.automaton.iter(part):
            while done < end:  # characters that end no piece are written as bytes
                done += 1
                if last[done] is None:
                    last[done] = (START, 1)
            if last[end + 1] is None:
                before = last[end + 1 - piece[1]]
                if before is not None:
                    ok = follows.get((before[0], piece[0]))
                    if self.may_follow(before[0], piece[0]) if ok is None else ok:
                        last[end + 1] = piece
        ids: list[int] = []
        at = len(part)
        while at:
            i, length = last[at] or (START, 1)
            if i == START:
                ids.extend(self.bytes[b] for b in reversed(part[at - 1].encode()))
            else:
                ids.append(i)
            at -= length
        return ids[::-1]

    def encode(self, text: str) -> tuple[list[int], str]:
        """The ids of a text, and the same joined by commas."""
        ids: list[int] = []
        written: list[str] = []
        words = self.words
        for part in self.parts.findall(SPACE + text.replace(" ", SPACE) if text else ""):
            known = words.get(part)
            if known is None:
                own = self.encode_part(part)
                known = own, ",".join(map(str, own))
                if len(words) < KEPT_WORDS and len(part) <= KEPT_LENGTH:
                    words[part] = known
            ids += known[0]
            written.append(known[1])
        return ids, ",".join(written)

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


def read_model(tokenizer_dir: str | None = None) -> bytes:
    """The model file in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def _per_worker(model: bytes, made: dict[bytes, PieceEncoder] = {}) -> PieceEncoder:
    key = hashlib.sha256(model).digest()
    if key not in made:
        made[key] = PieceEncoder(model)
    return made[key]


def encode_texts(docs: DataFrame, model: bytes, ids: bool = True) -> DataFrame:
    """``doc_id, ids, n_tokens, ids_sha256, decoded_sha256`` of every row of ``docs``.

    Null and empty texts have no ids and decode to the empty text.  Digests
    are SHA-256 in lower-case hex, of the decimal ids joined by commas and of
    the decoded text in UTF-8.  Without ``ids`` that column is left out.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)  # the vocabulary, under 1 MB
    columns = "doc_id long, " + "ids array<int>, " * ids + "n_tokens long, ids_sha256 string, decoded_sha256 string"

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _per_worker(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start:start + 256]
                rows = []
                for text in part["text"]:
                    found, written = encoder.encode(text or "")
                    decoded = encoder.decode(found) if found else ""
                    rows.append((*([found] if ids else []), len(found), hashlib.sha256(written.encode()).hexdigest(),
                                 hashlib.sha256(decoded.encode()).hexdigest()))
                out = pd.DataFrame(rows, columns=[*(["ids"] if ids else []), "n_tokens", "ids_sha256", "decoded_sha256"])
                out.insert(0, "doc_id", part["doc_id"].array)
                yield out

    return docs.select("doc_id", "text").mapInPandas(encode, columns)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for each row of ``documents``."""
    return encode_texts(read_table(spark, tables_dir, "documents"), read_model(), ids=False)
