"""Packing tokenized documents into sequences of a fixed length.

Pieces are placed so that the open sequences keep a varied set of gaps: each piece goes
where the sum, over all gap sizes, of the squared number of open sequences with that gap
becomes smallest. Varied gaps fit later pieces exactly, so few sequences stay unfilled.
Long pieces are placed first, by falling length; the short ones follow in any order.

Placement needs only the lengths. Pieces are dealt by a hash into groups of bounded
size, each packed by one task; a group wastes a few sequences at its end, however many
groups there are.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
#: Documents dealt to one packing task, on average.
GROUP_DOCUMENTS = 100_000
#: Texts whose tokens a worker holds at once.
TEXTS_AT_ONCE = 200

#: How the byte-level vocabulary splits text before merging, as its publisher states it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


@lru_cache(maxsize=2)
def load_tokenizer(folder: str):
    """The byte-level BPE tokenizer whose merge ranks are in ``byte_bpe_50k.tiktoken``.
    It gives the ids of ``byte_bpe_50k.json``, several times faster."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS
    )


@lru_cache(maxsize=2)
def load_exact_tokenizer(folder: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def encode(text: str, folder: str) -> np.ndarray:
    """The text's token ids. The faster tokenizer gives up on about a million blanks or line
    ends in a row; such texts go to the other one."""
    try:
        return load_tokenizer(folder).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(load_exact_tokenizer(folder).encode(text, add_special_tokens=False).ids)


def piece_starts(length: int, limit: int) -> list[int]:
    """Where the pieces of a document begin: all are ``limit`` long but the first."""
    return [0, *range((length - 1) % limit + 1, length, limit)]


def token_pieces(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_dir: str | None = None,
    limit: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pieces of at most ``limit`` tokens: (id, piece, start, length, ids). ``ids`` holds
    the tokens as little-endian unsigned 32-bit numbers; every document ends with token
    0. Null and empty texts give that one token. Each row gives its own pieces, also
    where an id repeats or is null. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def cut(batches):
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                rows = []
                for own, text in batch.iloc[at : at + TEXTS_AT_ONCE].itertuples(index=False):
                    ids = np.append(encode(text, folder) if text else [], END_OF_DOCUMENT).astype("<u4")
                    starts = piece_starts(len(ids), limit)
                    rows += [
                        (own, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))
                    ]
                yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids"])

    id_type = docs.schema["id"].dataType.simpleString()
    pieces = docs.mapInPandas(cut, f"id {id_type}, piece int, start long, length long, ids binary")
    return pieces.withColumnRenamed("id", id_col)


def place(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; lengths are from 1 to ``limit``."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    long_ones = np.flatnonzero(lengths >= limit // 6)
    order = np.r_[long_ones[np.argsort(-lengths[long_ones], kind="stable")], np.flatnonzero(lengths < limit // 6)]
    gaps = np.zeros(limit + 1, np.int64)  # open sequences by what still fits into them
    open_ones: dict[int, list[int]] = {}
    begun = 0
    for at in order.tolist():
        length = int(lengths[at])
        gap = limit
        if length < limit:
            here, after = gaps[length:limit], gaps[: limit - length]
            change = 2 * (after - here) + 2
            change[0] = 1 - 2 * here[0]  # a filled sequence is no longer counted
            change[here == 0] = np.iinfo(np.int64).max
            best = int(change.argmin())
            if change[best] <= 2 * gaps[limit - length] + 1:
                gap = length + best
        if gap == limit:
            sequence[at] = begun
            begun += 1
        else:
            gaps[gap] -= 1
            sequence[at] = open_ones[gap].pop()
        offset[at] = limit - gap
        if gap > length:
            gaps[gap - length] += 1
            open_ones.setdefault(gap - length, []).append(int(sequence[at]))
    return sequence, offset


def pack_pieces(pieces: DataFrame, groups: int, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``. Needs a column ``length`` from 1 to
    ``limit``; every other column is carried along, so leave out wide ones such as the
    tokens. ``groups`` is the number of packing tasks. Rows of one sequence fill it from offset 0 without gaps."""
    schema = T.StructType(
        [*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )
    group = F.pmod(F.xxhash64(*pieces.columns), F.lit(groups))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = place(rows["length"].to_numpy(), limit)
        return rows.drop(columns="packing_group").assign(sequence_id=sequence + (int(key[0]) << 40), offset=offset)

    return pieces.withColumn("packing_group", group).groupBy("packing_group").applyInPandas(pack, schema)


def pack_documents(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_dir: str | None = None,
    limit: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """The index of the packed sequences: (id, piece, start, length, ids_crc32, sequence_id,
    offset), one row per piece. ``ids_crc32`` tells whether tokens cut out again, by
    ``token_pieces``, are the ones that were packed."""
    pieces = token_pieces(documents, id_col, text_col, tokenizer_dir, limit)
    index = pieces.select(id_col, "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(index, 1 + documents.count() // GROUP_DOCUMENTS, limit)
