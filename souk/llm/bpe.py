"""Byte-level BPE over whole documents through a table of distinct words.

Merges never cross a word boundary, so a word has the same ids wherever it stands. Each
slice of documents is cut into words with array operations, the distinct words form a small
table, every one of them is encoded once, and the ids are joined back to the words'
positions. Decoding joins ids to their pieces. The result equals the tokenizers library's.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from souk.llm.batches import text_bytes, text_slices

LETTER, NUMBER, OTHER, SPACE, EDGE, UNSEEN = range(6)
#: Endings that are words of their own after an apostrophe.
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")


def _piece_bytes(vocabulary: dict[str, int]) -> dict[int, bytes]:
    """Each id's bytes. Pieces are written with one printable character per byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    return {i: bytes(byte_of[c] for c in piece) for piece, i in vocabulary.items()}


class WordEncoder:
    """Encodes and decodes texts with a byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        vocabulary = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = [vocabulary["".join(m)] for m in merges]
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or ids != sorted(ids):
            raise ValueError(f"{path} is not a byte-level BPE whose ids follow its merges")
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = list(special)
        pieces = _piece_bytes({p: i for p, i in vocabulary.items() if p not in special})
        self.newline = next(i for i, piece in pieces.items() if piece == b"\n")
        self.words = tiktoken.Encoding(
            "words", pat_str=r"[^\n]+|\n", special_tokens={},
            mergeable_ranks={piece: i for i, piece in pieces.items()})
        pieces |= {i: text.encode() for text, i in special.items()}
        self.pieces = pa.array([pieces.get(i, b"") for i in range(max(pieces) + 1)], pa.large_binary())
        self.kinds = np.full(0x110001, UNSEEN, np.uint8)
        self.kinds[-1] = EDGE

    def _kind(self, char: str) -> int:
        """The class in which the library's own splitter puts a character."""
        alone = lambda text: len(self.library.pre_tokenizer.pre_tokenize_str(text)) == 1
        return next((kind for probe, kind in (("a", LETTER), ("1", NUMBER), ("!", OTHER))
                     if alone(probe + char)), SPACE)

    def _word_starts(self, chars: np.ndarray) -> np.ndarray:
        """Marks the characters that begin a word; texts are parted by EDGE characters.

        Words are runs of letters, numbers or other signs, with one blank before them;
        white space otherwise, less its last character if a word follows; and the
        endings 's 't 're 've 'm 'll 'd.
        """
        kinds = self.kinds[chars]
        if len(unseen := np.unique(chars[kinds == UNSEEN])):
            self.kinds[unseen] = [self._kind(chr(c)) for c in unseen]
            kinds = self.kinds[chars]
        starts = np.ones(len(chars), bool)
        starts[1:] = kinds[1:] != kinds[:-1]
        before_word = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] < SPACE))
        starts[before_word] = True
        starts[before_word + 1] = chars[before_word] != 32
        quotes = np.flatnonzero((chars[:-1] == 39) & starts[:-1])
        first, second = chars[quotes + 1], chars[np.minimum(quotes + 2, len(chars) - 1)]
        length = np.isin(first, [ord(c) for c in SHORT_ENDINGS]) * 1
        for a, b in LONG_ENDINGS:
            length[(first == ord(a)) & (second == ord(b))] = 2
        quotes, length = quotes[length > 0], length[length > 0]
        starts[quotes + 1] = False
        starts[quotes[length == 2] + 2] = False
        starts[quotes + 1 + length] = True
        return starts

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each word has."""
        simple = np.asarray(pc.invert(pc.match_substring(words, "\n")))
        joined = pa.ListArray.from_arrays([0, int(simple.sum())], words.filter(pa.array(simple)))
        flat = np.array(self.words.encode_ordinary(pc.binary_join(joined, "\n")[0].as_py() + "\n"), np.uint32)
        ends = np.flatnonzero(flat == self.newline)
        counts = np.zeros(len(words), np.int64)
        counts[simple] = np.diff(ends, prepend=-1) - 1
        hard = [self._encode_lines(w) for w in words.filter(pa.array(~simple)).to_pylist()]
        if not hard:
            return flat[flat != self.newline], counts
        counts[~simple] = [len(ids) for ids in hard]
        ids, own = np.empty(counts.sum(), np.uint32), np.repeat(simple, counts)
        ids[own], ids[~own] = flat[flat != self.newline] if simple.any() else [], np.concatenate(hard)
        return ids, counts

    def _encode_lines(self, word: str) -> list[int]:
        """Ids of a word that holds line breaks, which may merge with their neighbours."""
        return self.library.encode(word, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and each text's end among them; a null is empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        plain = np.ones(len(texts), bool)
        for text in self.special:
            plain &= ~np.asarray(pc.match_substring(texts, text))
        if not plain.all():  # the library takes these strings out before it splits words
            return self._encode_whole(texts, plain)
        raw, ends = text_bytes(texts)
        if not len(raw):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        # One character of class EDGE stands after each text.
        edges = np.cumsum(np.asarray(pc.utf8_length(texts), np.int64) + 1) - 1
        chars = np.empty(edges[-1] + 1, np.uint32)
        inside = np.ones(len(chars), bool)
        inside[edges] = False
        chars[inside] = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
        chars[edges] = 0x110000
        at = np.flatnonzero(self._word_starts(chars)[inside])
        char_bytes = np.flatnonzero((raw & 0xC0) != 0x80)
        offsets = np.append(char_bytes[at], len(raw)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(raw)))
        table = words.dictionary_encode()
        ids, counts = self._encode_words(table.dictionary)
        which = np.asarray(table.indices)
        each = counts[which]
        word_ends = np.cumsum(each)
        first = (np.cumsum(counts) - counts)[which] - word_ends + each
        out = ids[np.repeat(first, each) + np.arange(word_ends[-1])]
        upto = np.searchsorted(at, edges - np.arange(len(edges)))
        return out, np.append(0, word_ends)[upto]

    def _encode_whole(self, texts: pa.Array, plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As encode(), leaving the texts that hold a special token to the library."""
        ids, ends = self.encode(texts.filter(pa.array(plain)))
        rest = iter(np.split(ids, ends[:-1]) if plain.any() else [])
        parts = [next(rest) if own else
                 np.array(self.library.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
                 for i, own in enumerate(plain)]
        return np.concatenate(parts), np.cumsum([len(p) for p in parts])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Each text's UTF-8 bytes, by joining ids to their pieces."""
        joined = self.pieces.take(pa.array(ids))
        raw, piece_ends = text_bytes(joined)
        bounds = np.append(0, piece_ends)[np.append(0, ends)]
        whole = raw.tobytes()
        texts = [whole[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        return [t.decode(errors="replace").encode() for t in texts]


@lru_cache(maxsize=4)
def load_encoder(path: str) -> WordEncoder:
    """One encoder per file and Python worker."""
    return WordEncoder(path)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every whole text, and the text decoded from them.

    Returns (doc_id, ids array<int>, decoded string), one row per input row. A null or
    empty text has no ids and decodes to the empty string. `tokenizer_file` is read on the
    executors.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, ends, encoder in _encoded(batches, tokenizer_file):
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int32)))
            decoded = pa.array(encoder.decode(ids, ends), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([doc_ids, lists, decoded], ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>, decoded string")


def _encoded(batches, tokenizer_file):
    encoder = load_encoder(tokenizer_file)
    for batch in batches:
        for start, stop in text_slices(batch.column(1)):
            part = batch.slice(start, stop - start)
            yield part.column(0), *encoder.encode(part.column(1)), encoder


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """What encode_documents() returns, as counts and digests instead of arrays and texts.

    Returns (doc_id, n_tokens long, ids_sha256, decoded_sha256), one row per input row. The
    digests are lower-case hex, of the ids as little-endian unsigned 32-bit integers and of
    the decoded text in UTF-8. A null text counts as empty.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda raw: hashlib.sha256(raw).hexdigest()
        for doc_ids, ids, ends, encoder in _encoded(batches, tokenizer_file):
            raw, bounds = ids.astype("<u4").tobytes(), np.append(0, ends)
            yield pa.RecordBatch.from_arrays([
                doc_ids, pa.array(np.diff(bounds), pa.int64()),
                pa.array([sha(raw[4 * a:4 * b]) for a, b in zip(bounds[:-1], bounds[1:])]),
                pa.array([sha(text) for text in encoder.decode(ids, ends)]),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
