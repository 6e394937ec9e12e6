"""Token files: flat unsigned integers with 64-bit document offsets, to be memory-mapped.

Documents are sorted by id over partitions. Each task encodes its documents and writes two
files: the token ids one after another (16 bits each if the vocabulary allows, else 32), and an
index with the offset of every document. A prefix sum over the partitions' token counts then
gives each file its place among all tokens. The manifest, a small table, names the files of the
task attempts that succeeded; files of lost attempts are never read.

Index file, all 64-bit little-endian: number of documents n, n + 1 offsets into the token file
(in tokens), n document ids (the least integer for null).
"""

from __future__ import annotations

import hashlib
import os
import string
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobalake.llm.common import documents, stored
from cobalake.session import output_root

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
NULL_ID = np.iinfo(np.int64).min
#: Words whose ids a Python worker remembers; when full it starts anew.
CACHED_WORDS = 1_000_000
BATCH_BYTES = 1 << 20

MANIFEST = ("tokens_file string, index_file string, token_bytes int, n_docs long, n_tokens long, "
            "first_id long, first_row long")
_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder(dict[bytes, bytes]):
    """Encodes texts with a tokenizer that treats the words between white space separately.

    Most words of a text have been met before, so this is a dictionary of the packed ids of words,
    and only new words go to the tokenizer. ``encode`` gives the same ids as the tokenizer does for
    whole texts.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        #: The and the are one word.
        self.ignores_case = self._pieces(string.ascii_uppercase) == self._pieces(string.ascii_lowercase)
        #: How single Latin letters reach the model. A word of such letters needs no other step,
        #: if letters always stay together.
        alone = {letter: self._pieces(letter) for letter in map(chr, range(0x41, 0x180)) if letter.isalpha()}
        self.letters = {letter: pieces[0] for letter, pieces in alone.items() if len(pieces) == 1}
        self.spelling = str.maketrans(self.letters)
        every = "".join(self.letters)
        if self._pieces(every) != [every.translate(self.spelling)]:
            self.letters = {}
        #: The marks behind a word are one piece of their own.
        self.parts_marks = self._pieces(f"a{string.punctuation}") == ["a", string.punctuation]

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer hands to its model for a text."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)] if self.tokenizer.pre_tokenizer else [text]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if (word.isalpha() and self.letters) or self.letters.keys() >= set(text):
            ids = [token.id for token in self.model.tokenize(text.translate(self.spelling))]
        elif self.parts_marks and (stem := text.rstrip(string.punctuation)) != text and stem and self.letters.keys() >= set(stem):
            packed = self[word] = self[stem.encode()] + self[text[len(stem) :].encode()]
            return packed
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        packed = self[word] = array("H" if self.type.itemsize == 2 else "I", ids).tobytes()
        return packed

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text as packed unsigned integers."""
        if len(self) > CACHED_WORDS:
            self.clear()
        found = self.__getitem__
        if self.ignores_case:
            return [b"".join(map(found, text.lower().split())) for text in texts]
        return [b"".join(map(found, text.split())) for text in texts]


def encoder_of(definition: str) -> WordEncoder:
    """The encoder of a tokenizer definition, made once per Python worker."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder named by a path or URI, and the folder's path in it."""
    if path.startswith("file:"):
        path = "/" + path[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _batches(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, list[bytes]]]:
    """Ids, row numbers and texts in portions of about ``BATCH_BYTES``."""
    ids, numbers, texts, size = [], [], [], 0
    for batch in rows:
        for i, n, text in zip(batch.column(0), batch.column(1), batch.column(2).cast(pa.binary()), strict=True):
            value = text.as_py() or b""
            ids.append(i.as_py())
            numbers.append(n.as_py())
            texts.append(value)
            size += len(value)
            if size >= BATCH_BYTES:
                yield ids, numbers, texts
                ids, numbers, texts, size = [], [], [], 0
    if ids:
        yield ids, numbers, texts


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode all documents in ascending order of their ids and write them under ``folder``.

    ``docs`` must be a stored table and ``folder`` one that all executors share. ``tokenizer`` is
    the path of a definition for the tokenizers library that treats words separately. Each
    document ends with ``end_id``; null texts consist of it alone. Documents without an id come
    first; those that share one stay in the table's order. Returns the manifest with ``base``,
    the number of tokens before each file. An empty table gives an empty manifest.
    """
    with open(tokenizer, encoding="utf-8") as source:
        definition = docs.sparkSession.sparkContext.broadcast(source.read())
    ordered = (docs.select(F.col(id_column).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_column).alias("text"))
               .repartitionByRange("id", "row").sortWithinPartitions("id", "row"))

    def write(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(definition.value)
        end = np.array([end_id], encoder.type).tobytes()
        system, root = file_system(folder)
        name = f"{root}/{uuid.uuid4().hex}"
        ids: list[int] = []
        ends = [0]
        first = None
        sink = None
        for own, numbers, texts in _batches(rows):
            if sink is None:
                system.create_dir(root, recursive=True)
                sink, first = system.open_output_stream(f"{name}.tokens"), (own[0], numbers[0])
            for packed in encoder.encode(texts):
                sink.write(packed + end)
                ends.append(ends[-1] + len(packed) // encoder.type.itemsize + 1)
            ids.extend(NULL_ID if i is None else i for i in own)
        if sink is None:
            return
        sink.close()
        with system.open_output_stream(f"{name}.index") as index:
            index.write(np.concatenate([[len(ids)], ends, ids]).astype("<i8").tobytes())
        made = [f"{name}.tokens", f"{name}.index", encoder.type.itemsize, len(ids), ends[-1], *first]
        columns = [x.split()[0] for x in MANIFEST.split(", ")]
        types = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 4]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(made, types, strict=True)], columns)

    written = stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "first_row").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))  # one row per file


def read_token_files(manifest: DataFrame, folder: str, documents_per_batch: int = 1000) -> DataFrame:
    """Read documents back: ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids``, the token ids as packed little-endian unsigned 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = file_system(folder)

        def opened(path: str, kind: np.dtype) -> np.ndarray:
            if isinstance(system, fs.LocalFileSystem):
                return np.memmap(path, kind, mode="r")
            with system.open_input_file(path) as source:
                return np.frombuffer(source.read_buffer(), kind)

        for part in (row for batch in batches for row in batch.to_pylist()):
            tokens = opened(part["tokens_file"], np.dtype(f"<u{part['token_bytes']}"))
            index = opened(part["index_file"], np.dtype("<i8"))
            n = int(index[0])
            offsets, ids = index[1 : n + 2], index[n + 2 :]
            for low in range(0, n, documents_per_batch):
                bounds = np.array(offsets[low : low + documents_per_batch + 1])
                own = np.array(ids[low : low + documents_per_batch])
                packed = [tokens[a:b].astype("<u4").tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, mask=own == NULL_ID), pa.array(part["base"] + bounds[:-1]), pa.array(np.diff(bounds)),
                     pa.array(packed, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    files = manifest.select("tokens_file", "index_file", "token_bytes", "base").repartition(max(1, manifest.count()), "tokens_file")
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write token files of all documents under the shared checkpoint folder, read them back and
    return each document's place, length and CRC-32."""
    folder = f"{output_root(docs.sparkSession, 'tokens')}/files"
    manifest = write_token_files(docs, tokenizer, folder)
    return read_token_files(manifest, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in token files; the tokenizer's definition
    is taken from the folder that TOKENIZER_DIR names."""
    return token_digests(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
