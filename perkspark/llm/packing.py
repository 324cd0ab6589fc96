"""Pack tokenised documents into training sequences with little padding.

Documents are cut where a sequence would be full, and once more so that all but a short tail
is a multiple of a grain: sizes that repeat fill sequences exactly. Pieces are placed online by
the sum-of-squares rule. An array counts the partly filled sequences of every fill level. A
piece goes where the sum of the squared counts grows least, which keeps all levels rare and
so leaves few sequences open at the end.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from perkspark.llm.common import in_slices, saved, table, tidy

LENGTH = 2048
GRAIN = 256
END_ID = 1
#: Pieces that one task packs; the last sequences of a task may stay partly empty.
PER_TASK = 50_000
#: Characters that a task cuts and packs at least, where it does both: some thousand sequences, of which about two stay partly empty.
TASK_CHARS = 8_000_000
#: Words whose ids a worker remembers, some 200 bytes each. Workers outlive a task, so this stays beside whatever runs next.
MEMORY = 300_000
PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long"
#: A space between white space belongs to a longer run, which the tokenizer splits as a whole.
RUN = re.compile(r" (?:(?<=\s )(?:\s|\Z)|(?<=\A )\s)")
#: Inside a word, the tokenizer always splits before punctuation that follows a letter, and around a single line break.
BREAK = re.compile(r"(?<=[^\W\d_])(?=[^\w\s'])|(?<=\S)(?=\n\S)|(?<=\S\n)(?=\S)")
#: Letters that are never split, with or without a space before them: ASCII and Latin ones.
LETTERS = re.compile("[ A-Za-zÀ-ÖØ-öø-ɏ][A-Za-zÀ-ÖØ-öø-ɏ]*")
#: What is looked up at once: such letters, common punctuation and single line breaks by themselves, else all up to the next space.
#: The tokenizer splits at each of these places too.
WORDS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]++(?![^\W\d_])| ?[.,;:!?]++(?=[ \nA-Za-z]|\Z)|\n(?=\S)| ?[^ ]+| ")


class Vocabulary(dict):
    """The ids of words as little-endian 32-bit numbers, found when a word is first asked for."""

    def __init__(self, tokenizer):
        from tokenizers import pre_tokenizers
        self.tokenizer, self.merged = tokenizer, tokenizer.model.tokenize
        # The tokenizer spells each byte as one visible character.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelled = {c: spell(chr(c))[0][0] for c in range(0x20, 0x250)}

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if LETTERS.fullmatch(word):
            ids = array("I", [t.id for t in self.merged(word.translate(self.spelled))]).tobytes()
        else:
            parts = BREAK.split(word)
            ids = b"".join(map(self.__getitem__, parts)) if len(parts) > 1 else self.whole(word)
        self[word] = ids
        return ids


@cache
def encoder(path: str) -> Callable[[str], bytes]:
    """Token ids of a text as little-endian 32-bit numbers.

    The tokenizer never joins characters across a space that follows a word, so each word is encoded
    once and remembered (``MEMORY`` words at most). Texts with longer runs of white space,
    or with a special token, go to the tokenizer whole.
    """
    from tokenizers import Tokenizer
    # Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    known = Vocabulary(tokenizer)

    def encode(text: str) -> bytes:
        if RUN.search(text) or any(s in text for s in special):
            return known.whole(text)
        if len(known) > MEMORY:
            known.clear()
        return b"".join(map(known.__getitem__, WORDS.findall(text)))

    return encode


def cuts(tokens: int, length: int = LENGTH, grain: int = GRAIN) -> list[int]:
    """Where the pieces of a document start, and its end."""
    return sorted({*range(0, tokens, length), tokens - tokens % grain, tokens})


def _cutter(tokenizer: str, length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Turns batches of documents into batches of pieces."""
    @tidy
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in in_slices(batches):
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encode(text or "") + end
                limits = cuts(len(ids) // 4, length)
                rows += [(doc, a, b - a, ids[4 * a:4 * b], len(ids) // 4) for a, b in zip(limits, limits[1:])]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"]).astype({"doc_id": "Int64"})

    return cut


def cut_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """``docs`` (doc_id and text) as pieces: doc_id, start, length, ids and doc_tokens.

    A document's tokens end with the id 1; ``ids`` are little-endian 32-bit numbers. Every
    piece has at most ``length`` tokens. Null and empty texts are one piece of one token.
    """
    return docs.select("doc_id", "text").mapInPandas(_cutter(tokenizer, length), PIECE)


class Packer:
    """Places pieces one by one; ``open`` holds the sequences of each fill level."""

    def __init__(self, length: int, first: int):
        self.length, self.next = length, first
        self.count = np.zeros(length + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(length)]

    def place(self, size: int) -> tuple[int, int]:
        """The sequence and offset for a piece of ``size`` tokens."""
        levels = self.length - size + 1
        after = 2 * self.count[size:] + 1
        after[-1] = 0  # a full sequence leaves the count
        growth = after - (2 * self.count[:levels] - 1)
        growth[0] = after[0]  # a new sequence
        growth[1:][self.count[1:levels] == 0] = np.iinfo(np.int64).max
        # Between equals, the fullest.
        level = levels - 1 - int(np.argmin(growth[::-1]))
        if level:
            self.count[level] -= 1
            sequence = self.open[level].pop()
        else:
            sequence, self.next = self.next, self.next + 1
        if level + size < self.length:
            self.count[level + size] += 1
            self.open[level + size].append(sequence)
        return sequence, level


def _fill(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """The pieces of one task with their places; no other task uses the same sequences."""
    packer = Packer(length, TaskContext.get().partitionId() << 40)
    for b in batches:
        b["sequence_id"], b["offset"] = zip(*map(packer.place, b["length"]), strict=True) if len(b) else ([], [])
        yield b


def pack_pieces(pieces: DataFrame, length: int = LENGTH, per_task: int = PER_TASK) -> DataFrame:
    """``pieces`` (a column ``length``, any others) with sequence_id and offset.

    Pieces are dealt evenly over tasks of about ``per_task`` pieces; each task fills its own sequences
    in a fixed order, so a lost task gives the same result again.
    """
    pieces = saved(pieces, "pieces")
    tasks = max(1, round(pieces.count() / per_task))
    key = F.xxhash64(*pieces.columns)
    schema = StructType(pieces.schema.fields + [StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return pieces.repartition(tasks, key).sortWithinPartitions(key, *pieces.columns).mapInPandas(lambda b: _fill(b, length), schema)


def tokenizer_path(folder: str | None = None) -> str:
    """``byte_bpe_50k.json`` in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    # Only the checksums travel to where the sequences are filled.
    pieces = cut_documents(table(spark, data_dir, "documents"), tokenizer_path(tokenizer_dir))
    return pack_pieces(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, length: int = LENGTH, task_chars: int = TASK_CHARS) -> DataFrame:
    """Pieces of all documents with their ids, their sequence and their offset in it.

    Token ids take more room than the text, so they are neither stored on the way nor shuffled: each task packs the
    pieces that it cuts. Small partitions are read together, ``task_chars`` characters to a task. ``docs`` are read twice, once
    for their length. If they keep their order, as stored tables do, a lost task gives the same result again.
    """
    cut = _cutter(tokenizer_path(tokenizer_dir), length)
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    return (docs.select("doc_id", "text").coalesce(max(1, chars // task_chars))
            .mapInPandas(lambda b: _fill(cut(b), length), f"{PIECE}, sequence_id long, offset long"))
