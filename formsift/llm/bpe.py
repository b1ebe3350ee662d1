"""Byte-level BPE encoding and decoding of whole texts.

Texts are split into pre-tokens, and the distinct pre-tokens of a batch run through a transducer
that each Python worker caches across tasks. There is no shuffle, and only the vocabulary is
broadcast. Special tokens aren't recognised and are encoded as ordinary text.
"""

import base64
import functools
import hashlib
import json
import os
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.llm.arrays import list_offsets, to_list_array, lengths_to_offsets
from formsift.llm.documents import text_or_empty, with_struct_fields
from formsift.llm.runtime import Columns, make_batch_udf
from formsift.llm.texts import WHITESPACE, Texts
from formsift.llm.transducer import Transducer
from formsift.llm.utf8 import Utf8StreamDecoder
from formsift.sources.storage import Files

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"

# The standard byte-level pre-tokenization pattern, which `split` implements, and its contractions.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_MAX_ID = 2**22
_IDS_PER_STEP = 1024


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast token-to-id mapping. Ids are also merge ranks: lower ids are merged first."""

    digest: str
    ranks: Broadcast = field(compare=False)

    @classmethod
    def of(cls, spark: SparkSession, ranks: Mapping[bytes, int]) -> "Vocabulary":
        """Broadcast a vocabulary. It must cover every single byte, with unique ids below 2**22."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        if len({rank for rank in ranks.values() if 0 <= rank < _MAX_ID}) < len(ranks):
            raise ValueError(f"Token ids must differ, and lie between 0 and {_MAX_ID}")
        digest = hashlib.sha256(repr(ranks).encode()).hexdigest()
        return cls(digest, spark.sparkContext.broadcast(dict(ranks)))

    @classmethod
    def read(
        cls, spark: SparkSession, filename: str, folder: str | None = None
    ) -> "Vocabulary":
        """Load a `.tiktoken` rank file or the `.json` file of a byte-level BPE tokenizer.

        `folder` may be on any file system. It defaults to the local directory in TOKENIZER_DIR.
        """
        folder = (
            folder or f"file://{os.path.abspath(os.environ[TOKENIZER_DIR_VARIABLE])}"
        )
        content = Files(spark).read_text(f"{folder}/{filename}")
        if filename.endswith(".json"):
            return cls.of(spark, _extract_tokenizer_ranks(json.loads(content)))
        lines = (line.split() for line in content.splitlines() if line)
        return cls.of(
            spark, {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offset into them. Runs on executors."""
        transducer, tokens = _compile_vocabulary(self)
        boundaries = split(texts)
        pretokens, inverse = Texts(texts.data, boundaries).factorised()
        # A pre-token in the vocabulary maps directly to its id, even if no merges would produce it.
        vocab_ids = pc.index_in(pretokens.to_arrow(), tokens).fill_null(-1).to_numpy()
        misses = np.flatnonzero(vocab_ids < 0)
        hits = np.flatnonzero(vocab_ids >= 0)
        merged = to_list_array(*transducer.encode(pretokens.take(misses)))
        encoded = pa.concat_arrays(
            [merged, to_list_array(vocab_ids[hits], np.arange(len(hits) + 1))]
        )
        ids = encoded.take(np.argsort(np.r_[misses, hits], kind="stable")[inverse])
        offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)]
        return ids.values.to_numpy(), offsets.astype(np.int64)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each list of token ids to text, streaming it in chunks. Runs on executors."""
        _, tokens = _compile_vocabulary(self)
        # Map unknown ids to the last token, a sentinel that is invalid UTF-8.
        ids = pa.array(np.where((ids >= 0) & (ids < len(tokens)), ids, len(tokens) - 1))
        decoder, texts = Utf8StreamDecoder(), []
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            chunk_starts = range(start, end, _IDS_PER_STEP)
            chunks = (
                tokens.take(ids[i : min(i + _IDS_PER_STEP, end)]) for i in chunk_starts
            )
            parts = [
                decoder.feed(bytes(c.buffers()[2][: c.total_values_length]))
                for c in chunks
            ]
            texts.append("".join(parts) + decoder.close())
        return texts


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `token_ids` column, which is empty for a null or empty text.

    Each row is encoded in full and independently, so document ids, duplicate rows and other
    columns don't affect the result.
    """

    def encode_batch(text: pa.Array) -> Columns:
        return [to_list_array(*vocabulary.encode(Texts.of(text)))]

    encode_udf = make_batch_udf(docs.sparkSession, encode_batch, "token_ids array<int>")
    return with_struct_fields(docs, encode_udf(text_or_empty()))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `text` column, which is empty for a null or empty list.

    Null ids, unknown ids and invalid UTF-8 sequences become U+FFFD.
    """

    def decode_batch(ids: pa.ListArray) -> Columns:
        return [
            vocabulary.decode(ids.flatten().fill_null(-1).to_numpy(), list_offsets(ids))
        ]

    decode_udf = make_batch_udf(df.sparkSession, decode_batch, "text string")
    return with_struct_fields(df, decode_udf(F.col("token_ids")))


def encode_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, so token shards can be checked for a lossless round trip.

    Adds `n_tokens`, `packed_ids` (little-endian unsigned 32-bit integers) and the `decoded` text.
    A null or empty text yields no ids and an empty decoded text.
    """

    def round_trip(text: pa.Array) -> Columns:
        ids, offsets = vocabulary.encode(Texts.of(text))
        return (
            np.diff(offsets),
            pack_token_ids(ids, np.diff(offsets)),
            vocabulary.decode(ids, offsets),
        )

    schema = "n_tokens long, packed_ids binary, decoded string"
    return with_struct_fields(
        docs, make_batch_udf(docs.sparkSession, round_trip, schema)(text_or_empty())
    )


def pack_token_ids(ids: np.ndarray, lengths) -> pa.Array:
    """Pack flattened id lists into a binary column of little-endian unsigned 32-bit integers."""
    return Texts(
        ids.astype("<u4").view(np.uint8), 4 * lengths_to_offsets(lengths)
    ).to_arrow()


def split(texts: Texts) -> np.ndarray:
    """Return the SPLIT_PATTERN match offsets, using the character classes of adjacent bytes."""
    data, classes = texts.data, texts.classes()
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[texts.offsets] = True
    is_boundary = is_text_start.copy()
    # A change of character class starts a pre-token, unless the previous byte is a space.
    is_boundary[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != 0x20)

    # Split off the last character of a whitespace run, unless the run ends the text.
    is_whitespace = classes == WHITESPACE
    run_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )
    for _ in range(2):
        run_ends -= data[run_ends] & 0xC0 == 0x80
    is_boundary[run_ends] = True

    quotes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
    remaining = texts.offsets[texts.holders(quotes) + 1] - quotes
    windows = texts.windows(quotes, max(map(len, _CONTRACTIONS)))
    for contraction in _CONTRACTIONS:
        size = len(contraction)
        matches = quotes[
            (remaining >= size) & (windows[:, :size] == list(contraction)).all(axis=1)
        ]
        is_boundary[matches + 1], is_boundary[matches + size] = False, True
    return np.flatnonzero(is_boundary)


@functools.lru_cache(maxsize=1)
def _compile_vocabulary(vocabulary: Vocabulary) -> tuple[Transducer, pa.Array]:
    ranks = vocabulary.ranks.value
    unknown_token = b"\xff"
    tokens = [unknown_token] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token
    return Transducer(ranks), pa.array(tokens, pa.large_binary())


def _extract_tokenizer_ranks(tokenizer: dict) -> dict[bytes, int]:
    """Extract a tokenizer's ranks, validating that they yield the same ids as its merge rules."""
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    is_plain = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not is_plain
        or tokenizer["normalizer"]
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
    merged_tokens = [
        "".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
    ]
    if not np.all(np.diff([model["vocab"][token] for token in merged_tokens]) > 0):
        raise ValueError("The tokenizer's ids don't follow the order of its merges")
    # Tokenizer files map printable bytes to themselves and the rest to code points from U+0100.
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    unprintable = [byte for byte in range(0x100) if byte not in printable]
    unicode_to_byte = {
        **dict(zip(printable, printable)),
        **dict(enumerate(unprintable, 0x100)),
    }
    return {
        token.translate(unicode_to_byte).encode("latin-1"): model["vocab"][token]
        for token in [*map(chr, unicode_to_byte), *merged_tokens]
    }
