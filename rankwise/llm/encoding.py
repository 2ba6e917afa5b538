"""Token ids of whole texts, encoded once per distinct word.

A byte-pair tokenizer that drops white space can never merge across a blank, so the ids of a
text are the ids of its blank-separated pieces in order. Natural text repeats its words, which
makes it several times faster to encode the distinct pieces of many texts, less those a bounded
table already holds, and to lay out their ids by Arrow. ``TextEncoder`` checks that its tokenizer
has this property.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

WORD_TABLE = "word_bpe_49k.json"  # the vocabulary file used when none is named
TABLE_SIZE = 400_000              # pieces remembered per worker, about 100 MB
LONGEST_KEPT = 48                 # longer pieces are encoded each time, so the table stays small
# No token spans the border of a letter and a mark, so it can part two pieces. U+0130 ends in a mark of its own in lower case.
WORD_END = r"([^\PL\x{130}])([[:punct:]])"


def tokenizer_path(path: str | None = None) -> str:
    """A tokenizer file: ``path``, or the default vocabulary in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TABLE)


def shared_tokenizer(spark: SparkSession, path: str | None = None):
    """The tokenizer's definition as a broadcast variable, so that executors need no file of their own.

    A vocabulary has a fixed size of a few MB, whatever the corpus.
    """
    with open(tokenizer_path(path), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def drops_white_space(definition: str) -> bool:
    """Whether the tokenizer ignores case, keeps only the runs its pattern matches, letters together, and
    spells them as bytes."""
    parts = json.loads(definition)
    steps = (parts.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    lowers = {"type": "Lowercase"} in ((parts.get("normalizer") or {}).get("normalizers") or [])
    return (lowers and [s.get("type") for s in steps] == ["Split", "ByteLevel"] and steps[0]["behavior"] == "Removed" and steps[0]["invert"]
            and r"[\p{L}]+" in steps[0]["pattern"].get("Regex", ""))


@lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """The worker's encoder for a tokenizer definition; its table outlives single batches."""
    return TextEncoder(definition)


def lower_case(piece: str) -> str:
    """``piece`` in lower case, or as it is where that could change its tokens: a final sigma has its own
    lower case, and some marks join only lower-case letters."""
    lower = piece.lower()
    plain = "\u03a3" not in piece and len(lower) == len(piece) and is_normalized("NFC", piece) and is_normalized("NFC", lower)
    return lower if plain else piece


def stays_whole(piece: str) -> bool:
    """Whether ``piece`` reaches the merges as it is: lower-case letters only, in normal form."""
    return piece.isalpha() and piece == piece.lower() and (piece.isascii() or is_normalized("NFC", piece))


class ByteLetters(dict):
    """How byte-level tokenizers spell each character, by code point; asked of the library once each."""

    def __missing__(self, code: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        self[code] = "".join(part for part, _ in ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code)))
        return self[code]


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, optionally with character spans."""

    def __init__(self, definition: str, table_size: int = TABLE_SIZE):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        if not drops_white_space(definition):
            raise ValueError("this tokenizer keeps white space, so texts can't be encoded word by word")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # control strings inside a text are ordinary text
        self.merges = Tokenizer(self.tokenizer.model)  # only the merges, for words that lie side by side
        self.merges.pre_tokenizer = WhitespaceSplit()
        [self.comma] = self.merges.encode(",", add_special_tokens=False).ids
        self.table_size = table_size
        self.stems: dict[str, bytes] = {}
        self.spans: dict[str, bytes] = {}
        self.span_stems: dict[str, bytes] = {}
        self.letters = ByteLetters()
        self.ends = dict(zip(".,", self._encode_stems([".", ","]), strict=True))

    def _look_up(self, pieces: Sequence[str], table: dict[str, bytes], encode) -> list[bytes]:
        """The entry of every piece, filling ``table`` with those it lacks."""
        found = list(map(table.get, pieces))
        if None in found:
            missing = list({p for p, f in zip(pieces, found, strict=True) if f is None})
            fresh = dict(zip(missing, encode(missing), strict=True))
            found = [fresh[p] if f is None else f for p, f in zip(pieces, found, strict=True)]
            if len(table) + len(fresh) > self.table_size:
                table.clear()
            table.update((p, f) for p, f in fresh.items() if len(p) <= LONGEST_KEPT)
        return found

    def _by_stem(self, pieces: list[str], table: dict[str, bytes], encode, end) -> Iterable[bytes]:
        """Entries of unknown pieces. Words that differ only in case or in a final stop or comma share one."""
        stems = [p[:-1] if p[-1:] in (".", ",") and p[-2:-1].isalpha() else p for p in pieces]
        lower = [s.lower() if s.isascii() else lower_case(s) for s in stems]
        found = self._look_up(lower, table, encode)
        return (f if len(s) == len(p) else f + end(p) for f, s, p in zip(found, stems, pieces, strict=True))

    def _encode_ids(self, pieces: list[str]) -> Iterable[bytes]:
        return self._encode_stems([p if p.isascii() else lower_case(p) for p in pieces])

    def _encode_spans(self, pieces: list[str]) -> Iterable[bytes]:
        end = lambda p: self.ends[p[-1]] + array("I", (len(p) - 1, len(p))).tobytes()
        return self._by_stem(pieces, self.span_stems, self._encode_span_stems, end)

    def _merge_words(self, words: list[str], together: int = 1000) -> Iterable[bytes]:
        """The ids of words that stay whole, spelled in byte letters. Commas part them, which no such word holds."""
        for i in range(0, len(words), together):
            [found] = self.merges.encode_batch_fast([" , ".join([*words[i:i + together], ""])], add_special_tokens=False)
            ids, start = np.array(found.ids, dtype="<u4"), 0
            data = ids.tobytes()
            for end in (4 * np.flatnonzero(ids == self.comma)).tolist():
                yield data[start:end]
                start = end + 4

    def _encode_stems(self, pieces: list[str]) -> Iterable[bytes]:
        whole = list(map(stays_whole, pieces))
        words = self._merge_words([p if p.isascii() else p.translate(self.letters) for p, w in zip(pieces, whole, strict=True) if w])
        rest = iter(self.tokenizer.encode_batch_fast([p for p, w in zip(pieces, whole, strict=True) if not w], add_special_tokens=False))
        return (next(words) if w else array("I", next(rest).ids).tobytes() for w in whole)

    def _encode_span_stems(self, pieces: list[str]) -> Iterable[bytes]:
        whole, merge = list(map(stays_whole, pieces)), self.tokenizer.model.tokenize
        rest = iter(self.tokenizer.encode_batch([p for p, w in zip(pieces, whole, strict=True) if not w], add_special_tokens=False))
        for p, merged in zip(pieces, whole, strict=True):
            found = merge(p if p.isascii() else p.translate(self.letters)) if merged else next(rest)
            if not merged:
                rows = [(i, a, b) for i, (a, b) in zip(found.ids, found.offsets, strict=True)]
            elif p.isascii():
                rows = [(t.id, *t.offsets) for t in found]
            else:  # merges count bytes: a token covers every character it has a byte of
                at = [i for i, c in enumerate(p) for _ in c.encode()]
                rows, byte = [], 0
                for t in found:
                    size = len(t.value.removesuffix("</w>"))
                    rows.append((t.id, at[byte], at[byte + size - 1] + 1))
                    byte += size
            yield array("I", chain.from_iterable(rows)).tobytes()

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text as bytes; a null text has none."""
        blanks = pc.replace_substring(pc.fill_null(pa.array(texts, pa.large_string()), ""), "\n", " ")
        split = pc.split_pattern(pc.replace_substring_regex(blanks, WORD_END, r"\1 \2"), " ")
        pieces = split.flatten().dictionary_encode()
        words = pc.if_else(pc.string_is_ascii(pieces.dictionary), pc.ascii_lower(pieces.dictionary), pieces.dictionary)
        found = self._look_up(words.to_numpy(zero_copy_only=False).tolist(), self.stems, self._encode_ids)
        ids = pa.array(found, pa.large_binary()).take(pieces.indices)
        _, ends, data = ids.buffers()  # the ids of all texts lie end to end: mark where each text begins
        begins = np.frombuffer(ends, dtype=np.int64)[split.offsets.to_numpy()]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(begins), data]).to_pylist()

    def encode_spans(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of one text, and the (start, end) character positions of each id."""
        pieces = (text or "").replace("\n", " ").split(" ")
        found = self._look_up(pieces, self.spans, self._encode_spans)
        rows = np.frombuffer(b"".join(found), dtype="<u4").reshape(-1, 3)
        starts = np.cumsum([0, *(len(p) + 1 for p in pieces[:-1])])
        shift = np.repeat(starts, [len(f) // 12 for f in found])
        return rows[:, 0], rows[:, 1:].astype(np.int64) + shift[:, None]


def text_groups(texts: Sequence[str | None], chars: int = 5_000_000) -> Iterable[tuple[int, int]]:
    """Consecutive ranges of ``texts`` holding about ``chars`` characters, one text at least."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t or "") > chars:
            yield start, i
            start, size = i, 0
        size += len(t or "")
    if start < len(texts):
        yield start, len(texts)
