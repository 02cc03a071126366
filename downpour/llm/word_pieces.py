"""Byte-pair encoding with word ends, by a lexicon of frequent words and exact merges.

Corpus-wide word counts choose the frequent words. Their ids are compiled into one automaton
(:mod:`downpour.llm.lexicon`), which Spark copies to each worker machine, where the processes
map it into memory. Words that it lacks are merged pair by pair, lowest rank first, as the
tokenizer file tells.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.fs
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from downpour.llm.arrow import slices, utf8
from downpour.llm.lexicon import Lexicon, compile_lexicon
from downpour.llm.storage import stored
from downpour.session import fresh_location

# Most frequent words of the corpus that the automaton holds.
LEXICON_WORDS = 100_000
# Texts between white space whose ids a process remembers.
_REMEMBERED = 700_000
# Words of more symbols are merged on their own.
_LONG = 64
_NO_RANK = 1 << 40


@functools.cache
def _byte_symbols() -> list[str]:
    """The character that stands for each byte: itself where it is printable, else from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(byte) if byte in plain else chr(next(others)) for byte in range(256)]


class WordPieces:
    """The encoding of one tokenizer file, with no lexicon or with one."""

    def __init__(self, tokenizer_json: str, lexicon: np.ndarray | None = None):
        settings = json.loads(tokenizer_json)
        model, special = settings["model"], settings["added_tokens"]
        end = model["end_of_word_suffix"]
        vocabulary = model["vocab"]
        self.tokens = np.array([None] * (1 + max([*vocabulary.values(), *(t["id"] for t in special)])), object)
        for token, number in [*vocabulary.items(), *((t["content"], t["id"]) for t in special)]:
            self.tokens[number] = token
        self.inner = np.array([vocabulary[symbol] for symbol in _byte_symbols()])
        self.last = np.array([vocabulary[symbol + end] for symbol in _byte_symbols()])
        merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
        pairs = np.array([vocabulary[a] << 20 | vocabulary[b] for a, b in merges])
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in merges])
        self.normalize = Tokenizer.from_str(tokenizer_json).normalizer.normalize_str
        self.words = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.special = {t["content"]: t["id"] for t in special}
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.lexicon = Lexicon(lexicon if lexicon is not None else compile_lexicon([], []))
        self.known: dict[bytes, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 20 | right
        places = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[places] == keys, self.ranks[places], _NO_RANK)

    def _merge_long(self, symbols: np.ndarray) -> bytes:
        """Merge one long word, with a heap of its pairs."""
        values = symbols.tolist()
        following = [*range(1, len(values)), -1]
        before = [*range(-1, len(values) - 1)]
        heap = [(rank, at, values[at], values[at + 1]) for at, rank in enumerate(self._rank(symbols[:-1], symbols[1:]).tolist()) if rank < _NO_RANK]
        heapq.heapify(heap)
        while heap:
            rank, at, left, right = heapq.heappop(heap)
            after = following[at]
            if values[at] != left or after < 0 or values[after] != right:
                continue
            values[at], values[after] = int(self.merged[rank]), -1
            following[at] = following[after]
            if following[at] >= 0:
                before[following[at]] = at
            for one in (before[at], at):
                if one >= 0 and following[one] >= 0:
                    pair = values[one], values[following[one]]
                    rank = int(self._rank(np.array(pair[0]), np.array(pair[1])))
                    if rank < _NO_RANK:
                        heapq.heappush(heap, (rank, one, *pair))
        return np.array([value for value in values if value >= 0], "<u4").tobytes()

    def merge(self, words: Sequence[bytes]) -> list[bytes]:
        """The packed ids of words by exact merges; words of equal length are merged together."""
        result: list = [None] * len(words)
        by_length = defaultdict(list)
        for number, word in enumerate(words):
            by_length[len(word)].append(number)
        for length, numbers in by_length.items():
            data = np.frombuffer(b"".join(words[number] for number in numbers), np.uint8).reshape(-1, length)
            symbols = np.column_stack([self.inner[data[:, :-1]], self.last[data[:, -1]]])
            if length > _LONG:
                for number, row in zip(numbers, symbols):
                    result[number] = self._merge_long(row)
                continue
            rows = np.array(numbers)
            ranks = self._rank(symbols[:, :-1], symbols[:, 1:])
            while len(rows):
                at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
                best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), _NO_RANK)
                open_ = best < _NO_RANK
                done, width = symbols[~open_].astype("<u4").tobytes(), 4 * symbols.shape[1]
                for place, number in enumerate(rows[~open_].tolist()):
                    result[number] = done[place * width : (place + 1) * width]
                rows, symbols, ranks, at, best = rows[open_], symbols[open_], ranks[open_], at[open_], best[open_]
                if not len(rows):
                    break
                each = np.arange(len(rows))
                symbols[each, at] = self.merged[best]
                stay = np.ones(symbols.shape, bool)
                stay[each, at + 1] = False
                symbols = symbols[stay].reshape(len(rows), -1)
                ranks = ranks[stay[:, 1:]].reshape(len(rows), -1)
                left, right = np.flatnonzero(at > 0), np.flatnonzero(at < symbols.shape[1] - 1)
                ranks[left, at[left] - 1] = self._rank(symbols[left, at[left] - 1], symbols[left, at[left]])
                ranks[right, at[right]] = self._rank(symbols[right, at[right]], symbols[right, at[right] + 1])
        return result

    def _learn(self, chunks: list[bytes]) -> None:
        """Find the ids of texts without white space between them."""
        pieces: list[list] = []
        for chunk in chunks:
            text = chunk.decode("utf-8")
            if text.isascii() and text.isalpha():
                pieces.append([text.lower().encode()])
                continue
            found: list = []
            for part in self.split(text):
                if part in self.special:
                    found.append(self.special[part])
                else:
                    found += [word.encode() for word in self.words(part.lower() if part.isascii() else self.normalize(part))]
            pieces.append(found)
        distinct = list({word for found in pieces for word in found if isinstance(word, bytes)})
        ids = dict(zip(distinct, self.lexicon.find(distinct)))
        unseen = [word for word, known in ids.items() if known is None]
        ids.update(zip(unseen, self.merge(unseen)))
        for chunk, found in zip(chunks, pieces):
            self.known[chunk] = b"".join(ids[word] if isinstance(word, bytes) else word.to_bytes(4, "little") for word in found)

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """The ids of UTF-8 texts, each packed as little-endian unsigned 32-bit numbers."""
        chunks = [text.split() for text in texts]
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        self._learn(list({chunk for each in chunks for chunk in each} - self.known.keys()))
        return [b"".join(map(self.known.__getitem__, each)) for each in chunks]

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ids, joined by spaces, as the file names no decoder."""
        return " ".join(self.tokens[np.frombuffer(ids, "<u4")].tolist())


def frequent_words(docs: DataFrame, size: int) -> DataFrame:
    """The most frequent words of all texts, at most ``size`` of them.

    Words are taken by steps of about one percent in frequency. The first step that would exceed
    the size, and all rarer words, are left out, so that no more than ``size`` words are ever sent.
    """
    words = F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")
    counts = docs.select(words).where("word != ''").groupBy("word").count()
    steps = stored(counts.select("word", F.floor(F.log2("count") * 64).alias("step")), "word-steps")
    total, least = 0, None
    for step, more in sorted(steps.groupBy("step").count().collect(), reverse=True):
        total += more
        if total > size:
            break
        least = step
    return steps.where(F.col("step") >= least if least is not None else F.lit(False)).select("word")


def _lexicon_file(docs: DataFrame, tokenizer_json: str, size: int) -> str:
    """Compile the corpus's most frequent words and hand the file to all workers; its name."""
    found = sorted(row.word.encode() for row in frequent_words(docs, size).collect())
    automaton = compile_lexicon(found, WordPieces(tokenizer_json).merge(found))
    location = fresh_location(docs.sparkSession, "lexicon")
    files, path = pyarrow.fs.FileSystem.from_uri(location)
    files.create_dir(os.path.dirname(path))
    with files.open_output_stream(path) as out:
        out.write(automaton.tobytes())
    docs.sparkSession.sparkContext.addFile(location)
    return os.path.basename(path)


def encode_texts(
    docs: DataFrame,
    tokenizer_json: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    lexicon_words: int = LEXICON_WORDS,
) -> DataFrame:
    """One row per document: id and ids, the token ids packed as little-endian 32-bit numbers.

    ``tokenizer_json`` is the content of a tokenizer file with word ends and byte symbols. Ids
    are those that the file defines, without added special tokens; special tokens that stand in a
    text count as such. Null and empty texts have no ids. Repeated rows stay; an empty table gives
    an empty result. Other columns are neither read nor returned.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    lexicon = _lexicon_file(docs, tokenizer_json, lexicon_words)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = WordPieces(shared.value, np.memmap(SparkFiles.get(lexicon), np.int64, "r"))
        for batch in slices(batches, 512):
            ids = pieces.encode([utf8(text) for text in batch.column("text")])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ids, pa.binary())], ["id", "ids"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(rows, f"id {kind}, ids binary").withColumnRenamed("id", id_column)


def decode_ids(encoded: DataFrame, tokenizer_json: str, id_column: str = "doc_id") -> DataFrame:
    """The rows of :func:`encode_texts` with a column text, decoded from the ids; null stays null."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = WordPieces(shared.value)
        for batch in slices(batches, 512):
            texts = [None if ids.as_py() is None else pieces.decode(ids.as_py()) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["id", "ids", "text"])

    kind = encoded.schema[id_column].dataType.simpleString()
    rows_in = encoded.select(F.col(id_column).alias("id"), "ids")
    return rows_in.mapInArrow(rows, f"id {kind}, ids binary, text string").withColumnRenamed("id", id_column)
