"""Token ids of many texts, encoding each distinct word once."""

from __future__ import annotations

import os
import re
import string

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers
from tokenizers.models import BPE

from larkspur.llm.text_arrays import EXACT, FOLDED, SpanHash, words

#: Words remembered by their hash, and ids kept for them; then the memory starts afresh.
SLOTS, KEPT_IDS = 1 << 22, 1 << 25
#: New words of letters encoded as one text.
RUN = 512

LETTERS, MARKS = np.zeros(256, bool), np.zeros(256, bool)
LETTERS[[*string.ascii_letters.encode()]] = True
MARKS[[*string.punctuation.encode()]] = True
LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+")


class WordTokens:
    """Ids by a tokenizer that splits at white space and drops it, so that a text's ids are those of its words in turn.

    Most tokenizers also part a word from the marks behind it and then take its
    letters whole. With these the marks are words of their own, so that fewer
    words are new, and new words of letters go straight to the tokenizer's model.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        folds = self.tokenizer.normalizer and self.tokenizer.normalizer.normalize_str(string.ascii_uppercase) == string.ascii_lowercase
        self.table = FOLDED if folds else EXACT
        self.added = [x.content.encode() for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self._letter_model()
        self._forget()

    def _letter_model(self) -> Tokenizer | None:
        """The tokenizer without the steps that words of letters don't need, if it parts these from marks."""
        model, split = self.tokenizer.model, self.tokenizer.pre_tokenizer
        if not isinstance(model, BPE) or model.unk_token is not None or model.continuing_subword_prefix or not split:
            return None
        if any(x.normalized for x in self.tokenizer.get_added_tokens_decoder().values()):
            return None
        word = string.ascii_lowercase
        if any([at for _, at in split.pre_tokenize_str(word + mark)] != [(0, 26), (26, 27)] for mark in string.punctuation):
            return None
        vocabulary = self.tokenizer.get_vocab()
        self.letters = np.zeros(max(vocabulary.values()) + 1, np.int64)  # bytes that each id stands for
        self.letters[list(vocabulary.values())] = [len(x.removesuffix(model.end_of_word_suffix or "")) for x in vocabulary]
        plain = Tokenizer(model)
        plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        return plain if plain.encode(word).ids == self.tokenizer.encode(word, add_special_tokens=False).ids else None

    def _forget(self) -> None:
        self.words, self.at, self.size = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int32), np.zeros(SLOTS, np.int32)
        self.ids, self.used = np.empty(1 << 16, np.uint32), 0

    def _keep(self, ids: np.ndarray) -> None:
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)

    def _encode_letters(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words of letters in turn, and how many each has."""
        text = " ".join(new)
        plain = (self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text).split(" ")
        if not all(map(str.isalpha, plain)):  # a letter became a letter and an accent
            return self._encode_each(new)
        ids = np.array(self.model.encode_batch_fast([" ".join(plain)])[0].ids, np.uint32)
        # A word ends with the id that completes its letters.
        last = np.searchsorted(np.cumsum(self.letters[ids]), np.cumsum([len(x.encode()) for x in plain]))
        return ids, np.diff(last, prepend=-1)

    def _encode_each(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for any words."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        return np.array([i for x in found for i in x], np.uint32), np.array([len(x) for x in found])

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in turn, and where each text's begin (with the end as last entry)."""
        if self.used > KEPT_IDS:
            self._forget()
        raw = data.tobytes()
        # Special tokens are looked for in the text as it stands, across letters and marks and by case.
        special = any(x in raw for x in self.added)
        apart = self.model is not None and not special
        begin, end, before = words(data, starts, parts=(LETTERS, MARKS) if apart else None)
        word = SpanHash(data, EXACT if special else self.table)(begin, end)
        slot = (word % np.uint64(SLOTS)).astype(np.int64)
        at, size = self.at[slot], self.size[slot]
        unknown = np.flatnonzero(self.words[slot] != word)
        if len(unknown):
            new, first, which = np.unique(word[unknown], return_index=True, return_inverse=True)
            first = unknown[first]
            texts = [raw[a:b].decode() for a, b in zip(begin[first].tolist(), end[first].tolist(), strict=True)]
            letters = np.array([apart and bool(LATIN.fullmatch(x)) for x in texts])
            order = np.argsort(~letters, kind="stable")  # words of letters come first
            new, first, which = new[order], first[order], np.argsort(order)[which]
            texts, some = [texts[i] for i in order.tolist()], int(letters.sum())
            found = [self._encode_letters(texts[i : min(i + RUN, some)]) for i in range(0, some, RUN)]
            ids, sizes = map(np.concatenate, zip(*found, *([self._encode_each(texts[some:])] if some < len(texts) else []), strict=True))
            places = (self.used + np.cumsum(sizes) - sizes).astype(np.int32)
            self._keep(ids)
            at[unknown], size[unknown] = places[which], sizes[which]
            self.words[slot[first]], self.at[slot[first]], self.size[slot[first]] = new, places, sizes
        total = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        return self.ids[np.repeat(at - total[:-1], size) + np.arange(total[-1])], total[before]
