"""Token files of directly addressable codes: any token can be read without decoding a block.

The ids of a run of documents are cut into chunks of eight bits.  Level 0 holds the lowest
chunk of every id, and a bitmap that says which ids go on; level 1 holds the next chunk of
those only, and so forth.  A directory with the number of set bits before every 512th
position leads from a position in one level to the position in the next.

The files are Parquet tables, one row for each run of documents, so that Spark's writers
commit them and any store that Spark knows can hold them.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfit.llm.tokenizers import KnownIds, byte_letters, encode_texts, is_word, pieces_of, unit_text, units_of

CHUNK = 8
BLOCK = 512

RUN_SCHEMA = (
    "part int, run int, before long, n_tokens long, doc_id long, doc_ids array<long>, doc_tokens array<long>, "
    "chunks array<binary>, more array<binary>, ranks array<binary>"
)


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """The chunks, continuation bitmaps and rank directories of all levels."""
    chunks, more, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while len(rest) or not chunks:
        goes_on = rest >> CHUNK > 0
        bits = np.packbits(goes_on, bitorder="little")
        blocks = np.add.reduceat(goes_on, np.arange(0, len(rest), BLOCK), dtype="<u4") if len(rest) else np.zeros(0, "<u4")
        chunks.append(rest.astype(np.uint8).tobytes())
        more.append(bits.tobytes())
        ranks.append((np.cumsum(blocks, dtype="<u4") - blocks).astype("<u4").tobytes())
        rest = rest[goes_on] >> CHUNK
    return chunks, more, ranks


def unpack(chunks: list[bytes], more: list[bytes]) -> np.ndarray:
    """All ids of a run."""
    ids = np.zeros(0, "<u4")
    for low, bits in zip(reversed(chunks), reversed(more), strict=True):
        own = np.frombuffer(low, np.uint8).astype("<u4")
        goes_on = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(own), bitorder="little").astype(bool)
        own[goes_on] |= ids << CHUNK
        ids = own
    return ids


def token_at(position: int, chunks: list[bytes], more: list[bytes], ranks: list[bytes]) -> int:
    """The id at one position of a run, from one chunk and one bitmap block of each level."""
    token = 0
    for level, (low, bits, directory) in enumerate(zip(chunks, more, ranks, strict=True)):
        token |= low[position] << CHUNK * level
        if not bits[position // 8] >> position % 8 & 1:
            break
        block = position // BLOCK
        inside = int.from_bytes(bits[block * BLOCK // 8 : position // 8 + 1], "little") & (1 << position % BLOCK) - 1
        position = int.from_bytes(directory[4 * block : 4 * block + 4], "little") + inside.bit_count()
    return token


@lru_cache(maxsize=1)
def _known(content: str) -> tuple[KnownIds, Callable[[str | None], list[str]]]:
    """A tokenizer file's encoder and how it parts texts, kept by each worker process from one task to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    rules = json.loads(content)
    parting = rules.get("pre_tokenizer") or {}
    usual = parting.get("type") == "ByteLevel" and parting.get("use_regex", True) and not parting["add_prefix_space"]
    usual = usual and not rules.get("normalizer") and all(token["special"] for token in rules["added_tokens"])
    split, text_of = (pieces_of, str) if usual else (units_of, unit_text)
    vocabulary = tokenizer.get_vocab()
    n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(units: list[str]) -> list[bytes]:
        """Encode units in one text where they begin with a space and end in a word; else one by one."""
        texts = list(map(text_of, units))
        joins = [text[0] == " " and not text[-1].isspace() for text in texts]
        one = [text for text, join in zip(texts, joins, strict=True) if join]
        ids = np.array(tokenizer.encode("".join(one), add_special_tokens=False).ids, "<u4")
        ends = np.searchsorted(np.cumsum(n_bytes[ids]), np.cumsum([len(x.encode()) for x in one]), "left") + 1
        own = iter([ids[a:b].tobytes() for a, b in zip([0, *ends], ends, strict=False)])
        alone = lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return [next(own) if join else alone(text) for text, join in zip(texts, joins, strict=True)]

    def encode_pieces(pieces: list[str]) -> list[bytes]:
        """Words go straight to the vocabulary's merges."""
        plain = list(map(is_word, pieces))
        merge, others = tokenizer.model.tokenize, iter(encode([x for x, word in zip(pieces, plain, strict=True) if not word]))
        ids = lambda piece: array("I", [token.id for token in merge(byte_letters(piece))]).tobytes()
        return [ids(piece) if word else next(others) for piece, word in zip(pieces, plain, strict=True)]

    return KnownIds(encode_pieces if usual else encode), split


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_token: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text and write the ids in ascending order of ``id_col`` (a long) to ``path``.

    ``tokenizer`` is the content of a tokenizer file with a byte-level vocabulary.  Each document ends with
    ``end_token``; a null or empty text is that token alone.  Repeated ids each keep their own tokens, a null id
    comes first, and other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_token], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, run, before = TaskContext.get().partitionId(), 0, 0
        known, split = _known(shared.value)
        for batch in batches:
            for at, found in encode_texts(batch["text"].tolist(), known, split=split):
                ids = np.frombuffer(b"".join([x + end for x in found]), "<u4")
                doc_ids = [None if pd.isna(x) else int(x) for x in batch["id"].iloc[at : at + len(found)]]
                chunks, more, ranks = pack(ids)
                row = (part, run, before, len(ids), doc_ids[0], doc_ids, [len(x) // 4 + 1 for x in found], chunks, more, ranks)
                yield pd.DataFrame([row], columns=[c.split()[0] for c in RUN_SCHEMA.split(", ")])
                run, before = run + 1, before + len(ids)

    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id").mapInPandas(encode, RUN_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents before it), n_tokens, ids (binary)."""
    runs = spark.read.parquet(path)
    ends = runs.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # one row per file
    first = ends.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("first"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run in batch.itertuples():
                ids = unpack(list(run.chunks), list(run.more)).tobytes()
                ends = np.cumsum(run.doc_tokens)
                starts = ends - run.doc_tokens
                yield pd.DataFrame({
                    "doc_id": pd.array(run.doc_ids, "Int64"), "start": run.first + run.before + starts,
                    "n_tokens": run.doc_tokens, "ids": [ids[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)],
                })

    held = runs.join(F.broadcast(first), "part").select("first", "before", "doc_ids", "doc_tokens", "chunks", "more")
    return held.mapInPandas(decode, "doc_id long, start long, n_tokens long, ids binary")
