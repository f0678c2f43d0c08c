"""Training sequences of a fixed length: token ids of whole documents, packed by best fit into few sequences."""

from __future__ import annotations

import array
import os
from collections import defaultdict
from collections.abc import Iterator
from math import ceil
from unicodedata import is_normalized

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from creditlens.llm.common import documents, saved

#: Tokens in a full sequence.
CAPACITY = 4096
#: Token id that ends every document.
END_ID = 1
#: Sequences that a task keeps open; beyond it the fullest is closed.
OPEN_BINS = 8192
#: Pieces with this many tokens together are placed at a time, the longest first (64 MB of ids).
BLOCK_TOKENS = 1 << 24
#: Words whose ids a Python worker remembers, about 200 bytes each; beyond it, it starts anew.
KNOWN_WORDS = 750_000
#: Texts whose ids are held at a time.
ROWS_AT_ONCE = 500
#: Marks that tokenizers split from the letters before them, whatever follows.
CLOSING_MARKS = ".,;:!?&$%#*"
#: Byte-level vocabularies write the bytes that are not printable Latin-1 characters as characters from 256 on.
BYTE_SYMBOLS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
#: Most sequences that are broadcast when tasks' last sequences are joined up (24 bytes each).
BROADCAST_SEQUENCES = 500_000
#: Most sequences from the ends of tasks that one task joins up.
ENDS_PER_TASK = 100_000


class WordIds(dict):
    """Token ids (little-endian, 4 bytes each) of words, encoded when first asked for.

    Words repeat far more often than tokenizers expect, so a text is cut at spaces and line ends.
    That is done only where the tokenizer shows that it drops white space and splits letters from
    the punctuation after them; else ``encoded`` gives it whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        parts = ("ab", "cd", "?!", "\u00e9f")
        whole = self._by_tokenizer("Ab cd?!\n\u00c9f")
        self.by_word = whole == b"".join(map(self._by_tokenizer, parts)) == b"".join(map(self._by_model, parts))

    def encoded(self, text: str) -> bytes:
        """Ids of a whole text, special tokens not added."""
        if not self.by_word:
            return self._by_tokenizer(text)
        if len(self) > KNOWN_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def __missing__(self, word: str) -> bytes:
        stem, lower = word.rstrip(CLOSING_MARKS), word.lower()
        if not stem.isalpha() or "\u03a3" in word:  # how a capital sigma is lowered depends on its place
            ids = self._by_tokenizer(word)
        elif stem != word:
            ids = self[stem] + self[word[len(stem):]]
        elif lower != word:
            ids = self[lower]
        else:
            ids = self._by_model(word) if is_normalized("NFC", word) else self._by_tokenizer(word)
        if len(word) <= 64:
            self[word] = ids
        return ids

    def _by_tokenizer(self, text: str) -> bytes:
        return array.array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _by_model(self, word: str) -> bytes:
        symbols = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_SYMBOLS)
        return array.array("I", [token.id for token in self.tokenizer.model.tokenize(symbols)]).tobytes()


class OpenBins:
    """Bounded-space best fit: a bit for every amount of free space that some open bin has."""

    def __init__(self, capacity: int, most: int) -> None:
        self.capacity, self.most = capacity, most
        self.free, self.by_free, self.open, self.made = 0, defaultdict(list), 0, 0

    def place(self, length: int) -> tuple[int, int]:
        """Number of the fullest open bin that has room for ``length``, else of a new one; and the place in it."""
        fitting = self.free >> length
        if fitting:
            space = length + _lowest(fitting)
            number = self._take(space)
        else:
            if self.open == self.most:
                self._take(_lowest(self.free))
            space, number = self.capacity, self.made
            self.made += 1
        if left := space - length:
            self.by_free[left].append(number)
            self.free |= 1 << left
            self.open += 1
        return number, self.capacity - space

    def _take(self, space: int) -> int:
        bins = self.by_free[space]
        number = bins.pop()
        if not bins:
            self.free ^= 1 << space
        self.open -= 1
        return number


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of the whole ``text`` of every row, then ``end_id``, cut only where longer than ``capacity``.

    A row comes back for each piece, with the other columns of ``docs``, ``piece`` (from 0), ``start`` (ids
    before it), ``length`` and ``ids`` (binary, unsigned little-endian, 4 bytes each).  A null text counts
    as empty: its only id is ``end_id``.  Repeated rows are encoded each; columns named like the added ones
    are replaced.  ``tokenizer_file`` is read here, so executors need no copy.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        # unpickled once in each Python worker, so what one task learns serves the next ones
        shared = docs.sparkSession.sparkContext.broadcast({"json": file.read()})
    end = array.array("I", [end_id]).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value
        if "words" not in state:
            state["words"] = WordIds(state["json"])
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = [state["words"].encoded(text or "") + end for text in part.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(ids, pa.binary())], [*part.schema.names[1:], "ids"])

    added = ("text", "piece", "start", "length", "ids")
    others = [F.col(f"`{name}`") for name in docs.columns if name.lower() not in added]
    size = F.length("ids") / 4
    cut = F.transform(F.sequence(F.lit(0), F.ceil(size / capacity) - 1), lambda i: F.struct(
        i.cast("int").alias("piece"), (i * capacity).cast("long").alias("start"),
        F.col("ids").substr((i * 4 * capacity + 1).cast("int"), F.lit(4 * capacity)).alias("ids")))
    encoded = docs.select("text", *others).mapInArrow(encode, StructType([*docs.select(*others).schema, StructField("ids", BinaryType())]))
    return encoded.select(*others, F.inline(cut)).withColumn("length", (F.length("ids") / 4).cast("long"))


def pack(parts: DataFrame, capacity: int = CAPACITY, open_bins: int = OPEN_BINS) -> DataFrame:
    """Rows of ``parts`` with ``sequence_id`` and ``offset``, their place in as few sequences as best fit finds.

    ``length`` (1 to ``capacity``) says how much room a row takes.  Each task packs the rows it reads; the last,
    partly filled sequences of all tasks are then packed once more as wholes.  Sequences have no gaps.  Where
    repeated or equally long rows go is open.  No rows give no rows; columns named like the added ones are replaced.
    """
    parts = parts.drop("sequence_id", "offset")
    placed = saved(_best_fit(parts, "length", capacity, open_bins), "packed")
    # what has an eighth of its room left can still take another sequence's content
    ends = saved(placed.groupBy("sequence_id").agg(F.sum("length").alias("filled")).where(F.col("filled") <= capacity * 7 // 8), "ends")
    n = ends.count()
    if n < 2:
        return placed
    dealt = ends.withColumnRenamed("sequence_id", "moved").repartition(ceil(n / ENDS_PER_TASK), "moved")
    moves = saved(_best_fit(dealt, "filled", capacity, open_bins).select(
        "moved", (-1 - F.col("sequence_id")).alias("to"), F.col("offset").alias("by")), "joined-ends")
    moves = F.broadcast(moves) if n <= BROADCAST_SEQUENCES else moves
    joined = placed.alias("at").join(moves.alias("move"), F.col("at.sequence_id") == F.col("move.moved"), "left")
    return joined.select(
        *(F.col(f"at.`{name}`") for name in parts.columns),
        F.coalesce("move.to", "at.sequence_id").alias("sequence_id"), (F.col("at.offset") + F.coalesce("move.by", F.lit(0))).alias("offset"))


def _best_fit(rows: DataFrame, size: str, capacity: int, open_bins: int) -> DataFrame:
    """``rows`` with ``sequence_id`` and ``offset``; every task fills sequences of its own."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, first = OpenBins(capacity, open_bins), TaskContext.get().partitionId() << 33
        for block in _blocks(batches, size):
            lengths = [n for batch in block for n in batch.column(size).to_pylist()]
            at = [(0, 0)] * len(lengths)
            for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
                at[i] = bins.place(lengths[i])
            done = 0
            for batch in block:
                own = at[done : done + len(batch)]
                done += len(batch)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([first + k for k, _ in own], pa.int64()), pa.array([place for _, place in own], pa.int64())],
                    [*batch.schema.names, "sequence_id", "offset"])

    schema = rows.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return rows.mapInArrow(place, schema)


def _blocks(batches: Iterator[pa.RecordBatch], size: str) -> Iterator[list[pa.RecordBatch]]:
    """Consecutive batches with about ``BLOCK_TOKENS`` tokens together."""
    block, tokens = [], 0
    for batch in batches:
        block.append(batch)
        tokens += sum(batch.column(size).to_pylist())
        if tokens >= BLOCK_TOKENS:
            yield block
            block, tokens = [], 0
    if block:
        yield block


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Packing job: where each piece of every document stands, with a checksum of its ids instead of the ids.

    ``tokenizer_file`` defaults to the 49k word vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    parts = pieces(documents(spark, data_dir).select("doc_id", "text"), tokenizer_file)
    return pack(parts.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
