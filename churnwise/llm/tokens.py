"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

#: Words whose ids a Python worker remembers at least; it holds twice as many at most.
REMEMBERED_WORDS = 300_000
#: Characters up to which a word is remembered.
LONGEST_REMEMBERED = 64

#: A space inside or at the end of a run of white space: there a text can't be cut before spaces.
_INNER_SPACE = re.compile(r"\s (?=\s|\Z)")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


#: Letters at the start of a word; digits of other scripts match too and are told by isalpha().
_LETTERS = re.compile(r"[^\W\d_]+")


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes, in order, for the
    characters from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {byte: chr(byte if byte in own else next(others)) for byte in range(0x100)}


class _Words(dict):
    """Ids of a word with the space before it, encoded when first asked for.

    Once full, the words become the older generation; those asked for again move back. Long ones, such
    as texts without spaces, aren't kept, so the number of words bounds the memory.
    """

    def __init__(self, encode):
        super().__init__()
        self._encode, self._older = encode, {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self._older = dict(self)
            self.clear()
        ids = self._older.get(word)
        if ids is None:
            ids = self._encode(word)
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids


class TokenEncoder:
    """Encodes texts to ids, kept as little-endian unsigned 32-bit integers in ``bytes``.

    A byte-level tokenizer cuts a text before it merges anything: before a space that follows a
    word, and after a run of letters. The ids of such parts simply follow each other, so the ids
    of words seen before need no second encoding. Texts where a cut at spaces isn't safe (runs of
    white space, special tokens) and other kinds of tokenizers are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, models, pre_tokenizers
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        before = self._tokenizer.pre_tokenizer
        self._by_word = (isinstance(before, pre_tokenizers.ByteLevel) and before.use_regex
                         and not before.add_prefix_space and self._tokenizer.normalizer is None
                         and isinstance(self._model, models.BPE))
        self._words, self._tails = _Words(self._encode_word), _Words(self.encode_whole)
        self._byte_letters = _byte_letters()
        self._space = self._byte_letters[ord(" ")]

    def encode_whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_word(self, word: str) -> bytes:
        """Ids of a space and ``word``, of which only the first run of letters is merged here."""
        if not word.isalpha():
            letters = _LETTERS.match(word)
            if not letters or not letters[0].isalpha():
                return self.encode_whole(" " + word)
            return self._words[letters[0]] + self._tails[word[letters.end():]]
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self._byte_letters)
        return array("I", [token.id for token in self._model.tokenize(self._space + word)]).tobytes()

    def encode(self, text: str) -> bytes:
        if (not self._by_word or _INNER_SPACE.search(text)
                or any(token in text for token in self._special)):
            return self.encode_whole(text)
        first, *words = text.split(" ")
        return self.encode_whole(first) + b"".join(map(self._words.__getitem__, words))


@lru_cache(maxsize=1)
def encoder(path: str) -> TokenEncoder:
    """The encoder of this Python process; workers keep it from task to task."""
    return TokenEncoder(path)
