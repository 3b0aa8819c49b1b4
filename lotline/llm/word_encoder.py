"""Encoding texts with a ``tokenizers`` file: whole by the library, or several times faster word by word."""

import json
import os
from itertools import batched
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lotline.llm.arrays import SPACE, to_flat_bytes
from lotline.llm.prefix_table import PrefixTable
from lotline.llm.word_cache import WordCache

# A word of these letters is neither changed nor split before its merges.
_PLAIN_LETTERS = ascii_lowercase + "".join(
    filter(str.islower, map(chr, range(ord("ß"), 256)))
)
# Added to the last symbol of a word.
_WORD_END = 1 << 16
# A text whose ids show whether a tokenizer lets words be encoded one by one.
_PROBE_TEXT = "It's  two words,\nor three. Été 12.5, x.y... the größte End "


class TextEncoder:
    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        some_at_a_time = map(list, batched(texts.to_pylist(), 256))
        encodings = (
            self._tokenizer.encode_batch_fast(some, add_special_tokens=False)
            for some in some_at_a_time
        )
        return pa.array(
            [encoding.ids for some in encodings for encoding in some],
            pa.list_(pa.int32()),
        )


class WordEncoder:
    """Gives the ids of a byte-level tokenizer that lower-cases, drops white space and marks the ends of words.

    Each distinct word is encoded once: one of plain letters by a prefix table, and any other by the library.
    Other kinds of tokenizer raise ``ValueError``.
    """

    def __init__(self, tokenizer: Tokenizer):
        model = json.loads(tokenizer.to_str())["model"]
        if not (suffix := model.get("end_of_word_suffix")):
            raise ValueError(
                "A tokenizer that doesn't mark the ends of words cannot encode word by word."
            )

        def marked(token: str) -> str:
            stem = token.removesuffix(suffix)
            return (
                token if stem == token else stem[:-1] + chr(ord(stem[-1]) + _WORD_END)
            )

        ((symbols, _),) = tokenizer.pre_tokenizer.pre_tokenize_str(_PLAIN_LETTERS)
        self._symbols = np.zeros(256, np.int64)
        self._symbols[list(_PLAIN_LETTERS.encode())] = list(map(ord, symbols))
        ids = {
            marked(token): n
            for token, n in model["vocab"].items()
            if not token.removesuffix(suffix).strip(symbols)
        }
        ranks = {
            (a, marked(b)): rank
            for rank, (a, b) in enumerate(model["merges"])
            if marked(a + b) in ids
        }
        self._table = PrefixTable(ids, ranks, unknown_id=tokenizer.get_vocab_size())
        self._added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._library, self._words = TextEncoder(tokenizer), WordCache(
            self._encode_words
        )
        if self.encode(pa.array([_PROBE_TEXT])) != self._library.encode(
            pa.array([_PROBE_TEXT])
        ):
            raise ValueError(
                "This tokenizer gives other ids word by word than for a whole text."
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Fold A-Z, and cut before white space and wherever an ASCII character ends a run of Latin letters."""
        data, offsets = to_flat_bytes(texts)
        data = np.where(data == ord("\n"), np.uint8(SPACE), data)
        is_ascii = data < 0x80
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        # After the byte C3 come the accented letters and, at 97 and B7, the signs for times and divided by.
        ends_letter = is_letter | (np.roll(data == 0xC3, 1) & (data & 0x1F != 0x17))
        closes_word = np.roll(ends_letter, 1) & is_ascii & ~is_letter
        # An accent may compose with a small letter though it doesn't with the capital.
        folds = is_letter & np.roll(is_ascii, -1)
        for token in self._added_tokens:
            for row in np.flatnonzero(pc.match_substring(texts, token)):
                closes_word[offsets[row] : offsets[row + 1]] = folds[
                    offsets[row] : offsets[row + 1]
                ] = False
        return self._words.encode(
            data | folds * np.uint8(0x20), offsets, (data == SPACE) | closes_word
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        words = pc.ascii_ltrim(words, " ")
        is_plain = np.array(
            pc.match_substring_regex(words, rf"\A[{_PLAIN_LETTERS}]+\z")
        )
        data, offsets = to_flat_bytes(words.filter(is_plain))
        symbols = self._symbols[data]
        symbols[offsets[1:] - 1] += _WORD_END
        ids, places = self._table.encode(symbols, offsets)
        plain = pa.ListArray.from_arrays(
            np.searchsorted(places, offsets).astype(np.int32), ids.astype(np.int32)
        )
        lists = pa.concat_arrays([self._library.encode(words.filter(~is_plain)), plain])
        return lists.take(
            np.where(
                is_plain, np.cumsum(is_plain) + np.sum(~is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
