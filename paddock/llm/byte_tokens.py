"""Byte-level BPE token ids of many texts, each distinct word encoded once per batch.

A word's ids don't depend on its neighbours as long as single spaces or line ends part
them.  Texts of that kind are cut there, and the tokenizer gets a batch's distinct words
in one call.  Texts with other white space go to it whole.

Texts that hold an added token, such as an end-of-text mark, go whole to the tokenizers library.
It reads them from the JSON file that lies beside the ranks under the same name.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paddock.llm.words import Words

#: The vocabulary's split into words, in a form that never backtracks.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: White space that joins its neighbours to one token, or that isn't a space or line end.
UNEVEN = r"[ \n][ \n]|[\x00-\x09\x0B-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


class ByteTokens:
    def __init__(self, ranks_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens={})
        self.line_end, = self.whole("\n")
        self.library = Tokenizer.from_file(f"{os.path.splitext(ranks_file)[0]}.json")
        self.added = [t.content for t in self.library.get_added_tokens_decoder().values()]

    def whole(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text)

    def _with_added(self, text: str) -> np.ndarray:
        if any(token in text for token in self.added):
            return np.array(self.library.encode(text, add_special_tokens=False).ids)
        return self.whole(text)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, end to end, and where each word's begin."""
        # White space alone would join the line ends put between the words.
        blank = pc.is_in(words, pa.array([" ", "\n"], words.type)).to_numpy(zero_copy_only=False)
        text = "\n".join(words.filter(pa.array(~blank)).to_pylist())
        ids = self.whole(f"{text}\n" if text else "")
        ends = np.flatnonzero(ids == self.line_end)
        counts = np.ones(len(words), np.int64)
        counts[~blank] = np.diff(ends, prepend=-1) - 1
        starts = np.concatenate([[0], np.cumsum(counts)])
        out = np.empty(starts[-1], np.int64)
        own = np.repeat(~blank, counts)
        out[own] = ids[ids != self.line_end]
        out[~own] = [self.whole(w)[0] for w in words.filter(pa.array(blank)).to_pylist()]
        return out, starts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, end to end, and where each text's begin."""
        uneven = pc.match_substring_regex(texts, UNEVEN)
        for token in self.added:
            uneven = pc.or_(uneven, pc.match_substring(texts, token))
        even = pc.if_else(uneven, pa.scalar("", texts.type), texts)
        marked = pc.replace_substring(pc.replace_substring(even, " ", "\0 "), "\n", "\0\n\0")
        words = Words.of(pc.split_pattern(marked, "\0").cast(pa.large_list(pa.large_string())))
        ids, offsets = words.place(*self._encode_words(words.distinct))
        if not pc.any(uneven).as_py():
            return ids, offsets
        parts = [self._with_added(t) if odd else ids[a:b] for t, odd, a, b in zip(
            pc.if_else(uneven, texts, pa.scalar("", texts.type)).to_pylist(), uneven.to_pylist(),
            offsets[:-1], offsets[1:], strict=True)]
        return (np.concatenate(parts).astype(np.int64),
                np.concatenate([[0], np.cumsum([len(p) for p in parts])]))


@lru_cache(maxsize=2)
def byte_tokens(ranks_file: str) -> ByteTokens:
    """One tokenizer per Python worker, which later tasks find warm."""
    return ByteTokens(ranks_file)
