"""Byte-level BPE over whole texts, with a compiled lexicon of frequent words.

The corpus' most frequent words are encoded once and compiled into a lexicon
file that every executor maps into memory. Other words are merged exactly by
the tokenizer's rules, so the lexicon only saves time and never changes an id.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from tempatlas.llm.lexicon import Lexicon, write_lexicon

TOKENIZER = "byte_bpe_50k.json"
LEXICON_WORDS = 40_000
# Words that occur less than once in so many documents aren't worth a place in the lexicon. How many
# are left depends on the language and the documents' length, not on their number.
RARE_DOCUMENTS = 10_000
# Texts are encoded and handed back in batches of about so many characters.
BATCH_CHARS = 1 << 21
# A task keeps the words encoded lately while they take about so many bytes.
RECENT_BYTES = 32_000_000
WORD_BYTES = 250

# How byte-level BPE splits a text into pieces; no merge crosses from one to the next.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Byte-level BPE never merges across a blank that starts a word, so texts are cut there.
WORD_START = re.compile(r" (?=\S)")
BEFORE_WORD = re.compile(r"(?= \S)")
OTHER_BLANK = re.compile(r" (?:\s|\Z)")
# Byte-level vocabularies write each byte as one character: printable ones as themselves, the rest from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF = {chr(b): b for b in PRINTABLE} | {
    chr(0x100 + n): b for n, b in enumerate(b for b in range(256) if b not in PRINTABLE)}

CHARACTER_OF = {b: c for c, b in BYTE_OF.items()}
TOKEN_ID = attrgetter("id")


def as_bytes(piece: str) -> bytes:
    return bytes(map(BYTE_OF.__getitem__, piece))


def words_of(text: str) -> list[str]:
    """The text cut at every blank that starts a word, without these blanks."""
    return WORD_START.split(text) if OTHER_BLANK.search(text) else text.split(" ")


class TokenTable:
    """The bytes that a tokenizer file's tokens stand for."""

    def __init__(self, spec: dict):
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        texts = {i: as_bytes(piece) for piece, i in spec["model"]["vocab"].items() if piece not in self.special}
        texts |= {i: s.encode() for s, i in self.special.items()}
        values = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.sizes = np.array([len(v) for v in values], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(values), np.uint8)

    def token_bytes(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the tokens stand for, one after the other."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - ends + sizes, sizes)]

    def decode(self, ids: np.ndarray) -> str:
        return self.token_bytes(ids).tobytes().decode("utf-8", errors="replace")


class ByteBpe(TokenTable):
    """Encodes and decodes as the tokenizer file says, its special tokens included."""

    def __init__(self, tokenizer_path: str):
        spec = read_tokenizer(tokenizer_path)
        super().__init__(spec)
        names = sorted(self.special, key=len, reverse=True)
        self.special_split = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None
        tokenizer = Tokenizer.from_str(json.dumps(spec))
        self.exact_split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge_characters = tokenizer.model.tokenize
        self.agreed: set[str] = set()
        self.disputed: set[str] = set()
        self.begin(None)

    def begin(self, lexicon: Lexicon | None) -> None:
        """Forget the words encoded so far, and look frequent ones up in this lexicon from now on."""
        self.lexicon = lexicon
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def split(self, text: str) -> list[str]:
        """The text's pieces.

        Unicode versions differ in which of the newest characters are letters.
        A word with one that the pattern here and the tokenizer's own splitter
        treat differently goes through the latter, which is much slower.
        """
        for c in set(text) - self.agreed - self.disputed:
            probe = f"a{c}a {c} 1{c}"
            same = PIECES.findall(probe) == [probe[a:b] for _, (a, b) in self.exact_split(probe)]
            (self.agreed if same else self.disputed).add(c)
        if not self.disputed or self.disputed.isdisjoint(text):
            return PIECES.findall(text)
        return [piece for word in BEFORE_WORD.split(text) for piece in (
            PIECES.findall(word) if self.disputed.isdisjoint(word) else [word[a:b] for _, (a, b) in self.exact_split(word)])]

    def merge(self, text: str) -> np.ndarray:
        """The ids of a text without special tokens, by the tokenizer's merge rules; each distinct piece is merged once."""
        pieces = self.split(text)
        distinct = list(set(pieces))
        # No UTF-8 text holds the byte FF, so it can part the pieces while all are rewritten together.
        characters = b"\xff".join(map(str.encode, distinct)).decode("latin-1").translate(CHARACTER_OF).split(CHARACTER_OF[0xFF])
        ids = {piece: array("i", map(TOKEN_ID, self.merge_characters(c))).tobytes() for piece, c in zip(distinct, characters)}
        return np.frombuffer(b"".join(map(ids.__getitem__, pieces)), np.int32)

    def merge_words(self, words: list[str]) -> Iterator[bytes]:
        """The packed ids of each word as it stands after a blank; many words are merged in one go."""
        done = 0
        while done < len(words):
            stop = done + 1
            chars = len(words[done])
            while stop < len(words) and chars + len(words[stop]) < BATCH_CHARS // 4:
                chars += len(words[stop])
                stop += 1
            some = words[done:stop]
            ids = self.merge(" " + " ".join(some))
            # A token belongs to the word in which its bytes end.
            word_ends = np.cumsum([len(word.encode()) + 1 for word in some])
            cuts = 4 * np.searchsorted(np.cumsum(self.sizes[ids]), word_ends, side="right")
            packed, begin = ids.tobytes(), 0
            for end in cuts.tolist():
                yield packed[begin:end]
                begin = end
            done = stop

    def learn(self, words: Iterable[str]) -> None:
        """Find the ids of words that follow a blank: those of frequent words in the lexicon, others by merging."""
        words = set(words)
        if self.known_bytes > RECENT_BYTES:
            self.known.clear()
            self.known_bytes = 0
        new = list(words.difference(self.known))
        self.known_bytes += sum(map(len, new)) + WORD_BYTES * len(new)
        if self.lexicon:
            found = self.lexicon.find([word.encode() for word in new])
            self.known.update((word, ids) for word, ids in zip(new, found) if ids is not None)
            new = [word for word, ids in zip(new, found) if ids is None]
        self.known.update(zip(new, self.merge_words(new)))

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        parts = [[[part] if part in self.special else words_of(part)
                  for part in (self.special_split.split(text) if self.special_split else [text])] for text in texts]
        words: set[str] = set()
        for text in parts:
            for first, *rest in text:
                words.update(rest)
        self.learn(words)
        found = []
        for text in parts:
            packed: list[bytes] = []
            for first, *rest in text:
                packed.append(self.first_ids(first))
                packed += map(self.known.__getitem__, rest)
            found.append(np.frombuffer(b"".join(packed), np.int32))
        return found

    def first_ids(self, word: str) -> bytes:
        """The packed ids of a special token or of what stands before the first word after a blank."""
        return np.int32(self.special[word]).tobytes() if word in self.special else self.merge(word).tobytes() if word else b""


def read_tokenizer(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


@lru_cache(maxsize=1)
def shipped_codec(tokenizer: str) -> ByteBpe:
    """The one codec of a worker process, from a file sent to its executor."""
    return ByteBpe(SparkFiles.get(tokenizer))


def task_codec(tokenizer: str, lexicon: str) -> ByteBpe:
    """The process's codec with a lexicon sent to its executor, for one task; end with ``begin(None)``."""
    codec = shipped_codec(tokenizer)
    codec.begin(Lexicon(SparkFiles.get(lexicon)))
    return codec


@lru_cache(maxsize=1)
def shipped_table(tokenizer: str) -> TokenTable:
    """What a worker process needs to decode."""
    return TokenTable(read_tokenizer(SparkFiles.get(tokenizer)))


def ship(spark: SparkSession, path: str) -> str:
    """Send a local file of the driver to every executor; returns its name there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """What stands most often between two blanks, counted over all whole texts."""
    words = docs.select(F.explode(F.split("text", " ")).alias("word")).where(r"word rlike '^\\S'")
    frequent = words.groupBy("word").count().where(F.col("count") > docs.count() // RARE_DOCUMENTS)
    top = frequent.orderBy(F.desc("count"), "word").limit(limit)
    return [row.word for row in top.collect()]


def ship_lexicon(docs: DataFrame, tokenizer_path: str) -> str:
    """Compile the frequent words, with their ids after a blank, and send the file to the executors."""
    words = [word for word in frequent_words(docs) if not word[0].isspace()]
    ids = ByteBpe(tokenizer_path).merge_words(words)
    path = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="lexicon-")), f"words-{uuid.uuid4().hex}.lexicon")
    write_lexicon(path, {word.encode(): np.frombuffer(packed, np.int32).tolist() for word, packed in zip(words, ids)})
    return ship(docs.sparkSession, path)


def text_slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``BATCH_CHARS`` bytes in a text column, at least one row each."""
    sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        limit = (sizes[start - 1] if start else 0) + BATCH_CHARS
        stop = max(start + 1, int(np.searchsorted(sizes, limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def encode_texts(docs: DataFrame, tokenizer_path: str, decoded: bool = False) -> DataFrame:
    """Every row's ``doc_id`` and ``ids``, the token ids of its whole text (none for a null text).

    With ``decoded``, also the ``text`` that these ids stand for, as ``decode_ids``
    gives it, but without a second Python process beside each task's first.
    """
    tokenizer, lexicon = ship(docs.sparkSession, tokenizer_path), ship_lexicon(docs, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = task_codec(tokenizer, lexicon)
        for batch in batches:
            for part in text_slices(batch, 1):
                ids = codec.encode_all([text or "" for text in part.column(1).to_pylist()])
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                columns = {"doc_id": part.column(0), "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))}
                if decoded:
                    columns["text"] = pa.array(map(codec.decode, ids), pa.string())
                yield pa.RecordBatch.from_pydict(columns)
        codec.begin(None)

    schema = "doc_id long, ids array<int>" + (", text string" if decoded else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """The rows ``doc_id, ids`` with the ``text`` that the ids stand for; bytes that are no UTF-8 become U+FFFD."""
    tokenizer = ship(encoded.sparkSession, tokenizer_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shipped_table(tokenizer)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                column = part.column(1)
                values, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                texts = [table.decode(ids) for ids in np.split(values, ends[:-1])]
                yield pa.RecordBatch.from_arrays([part.column(0), column, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def encoded_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Every document's token ids and their count, with digests of the ids and of the text decoded from them."""
    decoded = encode_texts(docs, tokenizer_path, decoded=True)
    return decoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, with the tokenizer in the folder ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encoded_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)).drop("ids")
