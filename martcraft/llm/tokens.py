"""Token ids of whole batches of texts by the tokenizers library, each distinct word encoded once."""

from __future__ import annotations

import itertools
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_PARTS = 1_500_000
SLICE_CHARS = 16_000_000  # text encoded at once; distinct words are looked up once in it
JOINED_PIECES = 200_000  # pieces whose ids are put in place together

# A space between two non-space characters; texts are cut only there.
_BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")
# Pieces that may be cut further: Latin letters, digits and ASCII signs, with single line breaks inside.
# Apostrophes (contractions) and "<" (control tokens such as <|endoftext|>) are left to the library.
_SIMPLE = re.compile(r" ?[!-&(-;=-~À-ÖØ-öø-ÿ]+(?:\n[!-&(-;=-~À-ÖØ-öø-ÿ]+)*")
_PARTS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+|[^A-Za-zÀ-ÖØ-öø-ÿ]+")
# White space after a leading space, or at the end (what str.isspace finds, in Arrow's pattern syntax).
_LOOSE = r"^ [\t-\r\x1c-\x1f\x{85}\pZ]|[\t-\r\x1c-\x1f\x{85}\pZ]\z"
_LETTERS = "".join(c for c in map(chr, range(256)) if re.fullmatch("[A-Za-zÀ-ÖØ-öø-ÿ]", c))
_WORD = re.compile(f" ?[{_LETTERS}]+")


class WordTokenizer:
    """Encodes texts with a tokenizer file, equal to encoding each whole text at once.

    Both kinds of public tokenizer used here begin a new token at a single
    space between two words, whatever stands before it, and wherever a run of
    letters begins or ends.  So a text is cut before such spaces, distinct
    pieces are cut into words and signs, each distinct part is encoded once, and
    the ids are joined.  Parts seen lately stay in a cache of about
    ``CACHED_PARTS``.  Spaces beside other white space are never cut at: there
    the split pattern looks further.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.width = 2 if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4
        # What the model sees of a space before a word, and of each letter in one.
        self.seen = {ord(" "): self._normal(" a")[:-1]} | {ord(c): self._normal("a" + c)[1:] for c in _LETTERS}
        self.cache: dict[str, bytes] = {}  # ids as unsigned 32-bit integers

    def _normal(self, word: str) -> str:
        normalizer = self.tokenizer.normalizer
        word = normalizer.normalize_str(word) if normalizer else word
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word))

    def _learn(self, parts: set[str]) -> None:
        """Encode new parts; words are normalized letter by letter and go straight to the model."""
        rest = []
        for part in parts:
            if _WORD.fullmatch(part):
                self.cache[part] = array("I", [t.id for t in self.model.tokenize(part.translate(self.seen))]).tobytes()
            else:
                rest.append(part)
        for part, encoded in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.cache[part] = array("I", encoded.ids).tobytes()

    def _ids(self, pieces: list[str]) -> list[bytes]:
        if len(self.cache) > CACHED_PARTS:
            self.cache.clear()
        known = self.cache
        ids = list(map(known.get, pieces))
        new = [i for i, found in enumerate(ids) if found is None]
        cut = [_PARTS.findall(pieces[i]) if _SIMPLE.fullmatch(pieces[i]) else [pieces[i]] for i in new]
        self._learn(set(itertools.chain.from_iterable(cut)) - known.keys())
        for i, parts in zip(new, cut):
            ids[i] = known[parts[0]] if len(parts) == 1 else b"".join([known[part] for part in parts])
        return ids

    @staticmethod
    def _pieces(rows: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Distinct pieces, the piece at each place of the joined texts, and where each text begins there."""
        def cut(marked):
            lists = pc.split_pattern(pa.array(marked, pa.large_string()), "\0")
            words = lists.flatten().dictionary_encode()
            return words.dictionary, words.indices.to_numpy(), lists.offsets.to_numpy()

        with_mark = [i for i, t in enumerate(rows) if "\0" in t]
        if with_mark:  # the mark itself stands in a text: cut in Python
            lists = [[t] if "\0" in t else _BETWEEN_WORDS.split(t) for t in rows]
            codes: dict[str, int] = {}
            index = [codes.setdefault(w, len(codes)) for w in itertools.chain.from_iterable(lists)]
            return list(codes), np.array(index, np.int64), np.cumsum([0, *map(len, lists)])
        marked = [t.replace(" ", "\0 ") for t in rows]
        distinct, index, starts = cut(marked)
        # White space at the end of a piece, or after its space, shows a text that was cut beside other white space.
        loose = pc.match_substring_regex(distinct, _LOOSE).to_numpy(zero_copy_only=False)
        if loose.any():
            seen = np.concatenate([[0], np.cumsum(loose[index])])[starts]
            for i in np.flatnonzero(np.diff(seen)):
                marked[i] = "\0".join(_BETWEEN_WORDS.split(rows[i]))
            distinct, index, starts = cut(marked)
        return distinct.to_pylist(), index, starts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts as one uint32 array, and the offset of each text's first id.

        A null text is encoded as an empty one.
        """
        distinct, index, texts_at = self._pieces([t or "" for t in texts.to_pylist()])
        pa.default_memory_pool().release_unused()  # what cutting took; the worker may idle beside others for long
        ids = self._ids(distinct)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        known = np.frombuffer(b"".join(ids), np.uint32)
        starts = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.concatenate([[0], np.cumsum(lengths[index])])
        found = np.empty(ends[-1], np.uint32)
        for a in range(0, len(index), JOINED_PIECES):  # a part at a time: the places take more memory than the ids
            some, own = index[a:a + JOINED_PIECES], ends[a:a + JOINED_PIECES + 1]
            place = np.arange(own[0], own[-1]) + np.repeat(starts[some] - own[:-1], np.diff(own))
            found[own[0]:own[-1]] = known[place]
        return found, ends[texts_at]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each file and Python worker."""
    return WordTokenizer(path)
