"""Pretrained tokenizers, loaded once on the driver and used in tasks."""

import hashlib
import json
import os
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from importlib.metadata import version
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from fareloom.llm import ragged
from fareloom.llm.tasks import iter_chunk_slices
from fareloom.llm.words import to_binary_array, lookup_indices

ENCODING_CHUNK_BYTES = 4 * 2**20
_MEMO_BYTES = 40 * 2**20
# The tokenizer libraries use about 100 bytes of memory per token in a call.
_BYTES_PER_CALL = 2**16
_PIECE_BATCH_SIZE = 2**15

# Text is split before whitespace followed by a word-start byte, and between a letter and punctuation.
# Word-start bytes exclude any byte that could begin a special token or non-ASCII whitespace.
_SPECIAL_TOKEN_PREFIX = b"<"
_WORD_START_BYTES = bytes(
    byte
    for byte in range(0x21, 256)
    if byte not in _SPECIAL_TOKEN_PREFIX + b"\xc2\xe1\xe2\xe3"
)
_WHITESPACE = b" \n"
_PUNCTUATION = b".,;:!?"

# Tokenizer pipeline steps whose output is unaffected by splitting at those boundaries.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {"type": "Whitespace"},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a `tokenizers` file (.json) or a `sentencepiece` file (.model)."""

    library: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Read a tokenizer file by absolute path, or by name within `folder` (default: $TOKENIZER_DIR)."""
        path = Path(folder or os.getenv("TOKENIZER_DIR", ""), name)
        library_by_suffix = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in library_by_suffix:
            raise ValueError(f"A tokenizer file ends in .json or .model, unlike {path}")
        return cls(library_by_suffix[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """SHA-256 digest of the library name, library version and file contents."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def encoder_per_worker(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Return a getter that lazily creates one encoder per Python worker, so the worker's tasks share its cache."""
        # A worker keeps its copy of a broadcast value across tasks for as long as they reference it.
        encoder_holder = spark.sparkContext.broadcast([])

        def get_encoder() -> Encoder:
            if not encoder_holder.value:
                encoder_holder.value.append(Encoder(self))
            return encoder_holder.value[0]

        return get_encoder


class Encoder:
    """Encodes texts without adding special tokens, truncating or padding.

    If the tokenizer's pipeline guarantees that no token crosses a word boundary, texts are split into words, and only
    words missing from a size-bounded cache are encoded. This produces the same token ids at a fraction of the cost.
    """

    def __init__(self, file: TokenizerFile):
        self._encode_all: Callable[[list[str]], Sequence[list[int]]]
        if file.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=file.content)
            self._encode_all = lambda texts: processor.encode(texts, num_threads=1)
            self.greatest_id = processor.vocab_size() - 1
            self._by_words = False
        else:
            tokenizer = tokenizers.Tokenizer.from_buffer(file.content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._encode_all = lambda texts: [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
            self.greatest_id = max(tokenizer.get_vocab().values())
            self._by_words = _supports_wordwise_encoding(json.loads(file.content))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        cache_indices, offsets = self._look_up(texts)
        lengths = self._lengths_of(cache_indices)
        ids = [self._ids[:0]]
        for batch in (
            slice(i, i + _PIECE_BATCH_SIZE)
            for i in range(0, len(cache_indices), _PIECE_BATCH_SIZE)
        ):
            ids.append(
                self._ids[
                    ragged.concat_ranges(
                        self._offsets[cache_indices[batch]], lengths[batch]
                    )
                ]
            )
        return np.concatenate(ids), ragged.sums(lengths, offsets)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        cache_indices, offsets = self._look_up(texts)
        return ragged.sums(self._lengths_of(cache_indices), offsets)

    def _lengths_of(self, cache_indices: np.ndarray) -> np.ndarray:
        return self._offsets[1:][cache_indices] - self._offsets[cache_indices]

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's cache index and the per-text piece offsets, encoding and caching any misses."""
        if self._pieces.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        pieces, offsets = _split_texts(texts, self._by_words)
        dict_array = pieces.cast(pa.binary()).dictionary_encode()
        cache_indices = lookup_indices(dict_array.dictionary, self._pieces)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
        self._remember(dict_array.dictionary.take(cache_misses))
        return cache_indices[dict_array.indices.to_numpy()], offsets

    def _remember(self, pieces: pa.Array) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids, offsets = [self._ids], [self._offsets]
        for batch in iter_chunk_slices(pieces, size=_BYTES_PER_CALL):
            encoded = self._encode_all(
                pieces[batch].cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            ids.append(np.fromiter(chain.from_iterable(encoded), self._ids.dtype))
            offsets.append(
                offsets[-1][-1]
                + np.cumsum([*map(len, encoded)], dtype=self._offsets.dtype)
            )
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._ids, self._offsets = np.concatenate(ids), np.concatenate(offsets)

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids, self._offsets = np.zeros(
            0, np.min_scalar_type(self.greatest_id)
        ), np.zeros(1, np.uint32)


def _split_texts(texts: pa.Array, by_words: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces (words if `by_words`, else whole texts) and return them with per-text piece offsets."""
    text_bytes = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b"".join(text_bytes)
    text_offsets = ragged.lengths_to_offsets([len(text) for text in text_bytes])
    is_boundary = (
        _find_word_boundaries(data) if by_words else np.zeros(len(data) + 1, bool)
    )
    # Trailing whitespace in one text must not be treated as the prefix of the next text's first word.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)


def _find_word_boundaries(data: bytes) -> np.ndarray:
    """Return a boolean mask of split points, with an entry for the position before each byte and one for the end."""

    def byte_mask(byte_set: bytes) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = byte_mask(_WHITESPACE)[:-1] & byte_mask(_WORD_START_BYTES)[1:]
    is_boundary[1:-1] |= (
        byte_mask(string.ascii_letters.encode())[:-1] & byte_mask(_PUNCTUATION)[1:]
    )
    return is_boundary


def _supports_wordwise_encoding(config: dict) -> bool:
    def get_steps(name: str, sequence_key: str) -> list[dict]:
        step = config.get(name)
        return step.get(sequence_key, [step]) if step else []

    def matches_any(step: dict, specs: Sequence[dict]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    def is_split_safe(added_token: dict) -> bool:
        content = added_token["content"].encode()
        uses_context = (
            added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
        )
        return (
            content.startswith(_SPECIAL_TOKEN_PREFIX)
            and not uses_context
            and not {*content} & {*_WHITESPACE, *_PUNCTUATION}
        )

    splitter, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        all(
            matches_any(step, _WORDWISE_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and matches_any(splitter, _WORD_SPLITTERS)
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not config["model"].get("dropout")
        and all(map(is_split_safe, config["added_tokens"]))
    )
