"""Packing of tokenised documents into sequences without padding.

A document's length is written as a sum of powers of two, and the document is
cut into pieces of these lengths. Each piece is a sequence of its own, so no
sequence crosses documents, and training batches take sequences of one length.
"""

from __future__ import annotations

import os
import re
import sys
import zlib
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.llm.hashing import text_blocks
from cityflow.sources.tables import read_table

END_OF_DOCUMENT = 2
FINAL_MARK = re.compile(rb"(?<=[a-z])([.,])(?=[ \t-\r]|\Z)")
CACHED_WORDS = 800_000


def power_lengths(n: int, longest: int) -> list[int]:
    """``n`` as full pieces of ``longest`` (a power of two), then falling powers of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def separate_words(text: bytes) -> list[bytes]:
    """Words of a text for a tokenizer that ignores case and parts letters from punctuation.

    Small letters and a separate final comma or full stop give the same tokens
    with fewer distinct words. Texts with ``<|`` may name special tokens, whose
    case counts.
    """
    if b"<|" in text:
        return text.split()
    return FINAL_MARK.sub(rb" \1", text.lower()).split()


def packed_pieces(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text",
                  longest: int = 4096, with_tokens: bool = True) -> DataFrame:
    """One row per sequence: doc_id, start, length, ids_crc32, doc_tokens, tokens, sequence_id.

    ``tokenizer_json`` is the content of a tokenizer file whose words end at
    white space. Tokens are found once per distinct word. Each document ends
    with id 2; a null or empty text is that id alone. Equal documents each give
    their own sequences.

    Within each partition, sequences of one length lie together, as a batch
    takes them. They are sorted where they are, so a common length fills no
    single task; ``partitionBy("length")`` writes one file a task for each length.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        # Kept between the tasks of one Python worker: little-endian 32-bit token ids of each word.
        store = sys.modules.setdefault("cityflow_word_tokens", SimpleNamespace(source=None))
        if store.source != tokenizer_json:
            store.source, store.tokenizer, store.ids = tokenizer_json, Tokenizer.from_str(tokenizer_json), {}
        tokenizer, ids = store.tokenizer, store.ids
        whole, word, mark = (tokenizer.encode(x, add_special_tokens=False).ids for x in ("Word.", "word", "."))
        words_of = separate_words if whole == word + mark else bytes.split
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column("text")):
                if len(ids) > CACHED_WORDS:
                    ids.clear()
                words = [words_of(data[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                missing = list(set().union(*words).difference(ids))
                found = tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in missing],
                                                    add_special_tokens=False)
                ids.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(missing, found, strict=True))
                rows = []
                for i, text in enumerate(words):
                    tokens = b"".join([ids[w] for w in text]) + end
                    start = 0
                    for length in power_lengths(len(tokens) // 4, longest):
                        piece = tokens[4 * start:4 * (start + length)]
                        rows.append((first + i, start, length, zlib.crc32(piece), len(tokens) // 4, piece))
                        start += length
                row, start, length, crc, total, pieces = zip(*rows, strict=True)
                out = [batch.column("doc_id").take(pa.array(row)), *(pa.array(x, pa.int64()) for x in (start, length, crc, total))]
                if with_tokens:
                    flat = pa.array(np.frombuffer(b"".join(pieces), "<i4"))
                    out.append(pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(length)]).astype(np.int32), flat))
                yield pa.RecordBatch.from_arrays(out, names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["tokens"] * with_tokens
    kinds = ["long"] * 5 + ["array<int>"] * with_tokens
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    pieces = texts.mapInArrow(cut, ", ".join(f"{n} {k}" for n, k in zip(names, kinds, strict=True)))
    return pieces.sortWithinPartitions("length").withColumn("sequence_id", F.monotonically_increasing_id())


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Content of a tokenizer file in ``folder`` (default: the folder in TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place and checksum of every piece of every document."""
    pieces = packed_pieces(read_table(spark, tables_dir, "documents"), read_tokenizer(), with_tokens=False)
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.lit(0).cast("long").alias("offset"))
