"""Fast tokenisation of text columns with a word-splitting tokenizer file."""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distinct words whose ids a worker remembers (about 150 MB); when full, it starts anew.
REMEMBERED_WORDS = 800_000
# Words encoded as one text; the tokenizer needs some hundred bytes for each byte of it.
JOINED_WORDS = 5_000


@lru_cache(maxsize=None)
def ends_in_letter(character: str) -> bool:
    """Whether a character is a letter or digit, and ends in one when it is put
    in lower case and composed; some end in a mark, which joins the punctuation after it."""
    if not character or unicodedata.category(character)[0] not in "LN":
        return False
    return unicodedata.category(unicodedata.normalize("NFC", character.lower())[-1])[0] in "LN"


class WordEncoder:
    """Encodes texts by their distinct words.

    For lower-casing tokenizers that cut at white space and where letters and
    punctuation meet, and mark the ends of words, a text's ids are those of
    its words in turn. Words repeat, so encoding each once and copying its ids
    takes a fraction of the time.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        ending = self.tokenizer.model.end_of_word_suffix
        if not ending:
            raise ValueError(f"{path} does not mark the ends of words")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(ending)]] = True
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {"": 0}
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(2, np.int32)

    def _remember(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.starts = np.concatenate((self.starts, (ends + len(self.ids)).astype(np.int32)))
        self.ids = np.concatenate((self.ids, ids))

    def _learn(self, words: list[str]) -> None:
        """Encode words not met before: plain ones joined into one text, whose
        ids fall apart again at the ends of words; the others one by one."""
        plain = [w for w in words if w.isalpha()]
        joined = (" ".join(plain[at:at + JOINED_WORDS]) for at in range(0, len(plain), JOINED_WORDS))
        ids = np.concatenate([np.zeros(0, np.uint32), *(
            np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32) for text in joined)])
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(plain):
            self._remember(plain, ids, ends)
            words = [w for w in words if not w.isalpha()]
        apart = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        self._remember(words, np.fromiter(chain.from_iterable(apart), np.uint32),
                       np.cumsum(np.fromiter(map(len, apart), np.int64, len(apart))))

    def _codes(self, words: pa.Array) -> np.ndarray:
        """Positions among the remembered words of each word's two parts: the
        word itself, and full stops and commas after a letter or digit."""
        heads = pc.ascii_rtrim(words, characters=".,")
        endings = pc.utf8_slice_codeunits(heads, -1)
        whole = [c for c in pc.unique(endings).to_pylist() if not ends_in_letter(c)]
        heads = pc.if_else(pc.is_in(endings, value_set=pa.array(whole, endings.type)), words, heads)
        cut = np.asarray(pc.binary_length(words)) - np.asarray(pc.binary_length(heads))
        tailed = np.flatnonzero(cut)
        tails = [w[-n:] for w, n in zip(words.take(pa.array(tailed)).to_pylist(), cut[tailed].tolist())]
        coded = heads.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        known = self.known
        new = [w for w in {*distinct, *tails} if w not in known]
        if new:
            self._learn(new)
        codes = np.zeros((len(words), 2), np.int32)
        codes[:, 0] = np.fromiter(map(known.__getitem__, distinct), np.int32, len(distinct))[np.asarray(coded.indices)]
        codes[tailed, 1] = [known[t] for t in tails]
        return codes

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts``, each text followed by ``end_id``, and the
        position where each text begins (one more than there are texts)."""
        texts = pc.fill_null(texts, "")
        if not any(pc.any(pc.match_substring(texts, s, ignore_case=True)).as_py() for s in self.special):
            texts = pc.ascii_lower(texts)  # fewer distinct words; the names of special tokens keep their case
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        last = 2 * np.cumsum(np.asarray(pc.list_value_length(lists), np.int64))
        codes = self._codes(words.dictionary)[np.asarray(words.indices)].reshape(-1)
        codes = np.insert(codes, last, len(self.known))
        pool = np.concatenate((self.ids, np.array([end_id], np.uint32)))
        starts = np.concatenate((self.starts, np.array([len(pool)], np.int32)))
        lengths = starts[codes + 1] - starts[codes]
        after = np.cumsum(lengths, dtype=np.int32)
        at = np.repeat(starts[codes] - (after - lengths), lengths)
        at += np.arange(len(at), dtype=np.int32)
        return pool[at], np.concatenate(([0], after[last + np.arange(len(last))])).astype(np.int64)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept for the life of a Python worker."""
    return WordEncoder(path)
