"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import os
import re
from array import array

from tokenizers import Tokenizer, pre_tokenizers

# Lower-case Latin letters: normalising leaves such words alone and no split pattern cuts them.
PLAIN = re.compile("[a-zß-öø-ÿ]+")


class WordEncoder:
    """Encodes texts with a lower-casing byte-level vocabulary that drops white space.

    Such a vocabulary never joins characters across white space, so the ids of
    a text are the ids of its words in a row. Words are cut at ASCII white
    space only, which every such vocabulary treats as a gap. Ids are kept as
    little-endian unsigned 32-bit values.
    """

    def __init__(self, path: str, end_id: int, max_words: int = 350_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): level.pre_tokenize_str(c)[0][0] for c in map(chr, range(97, 256)) if PLAIN.match(c)}
        self.end = array("I", [end_id]).tobytes()
        self.max_words = max_words
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` (null: none), then the end id."""
        raw = (text or "").encode()
        words = (raw if b"<|" in raw else raw.lower()).split()  # special tokens are matched before lower-casing
        known = self.known
        new = [word for word in dict.fromkeys(words) if word not in known]
        if new:
            if len(known) + 2 * len(new) > self.max_words:
                known.clear()
                new = list(dict.fromkeys(words))
            self._learn(new)
        return b"".join(map(known.__getitem__, words)) + self.end

    def _learn(self, words: list[bytes]) -> None:
        known, tokenize = self.known, self.tokenizer.model.tokenize
        rest = []
        for word in words:
            # Punctuation behind a plain word is always a token run of its own.
            stem = word.rstrip(b".,")
            plain = stem.decode().lower()
            tail = word[len(stem):]
            if not PLAIN.fullmatch(plain) or tail not in known and len(tail) > 0:
                rest.append(word)
                if tail and tail not in known:
                    rest.append(tail)
                continue
            if stem not in known:
                known[stem] = array("I", [t.id for t in tokenize(plain.translate(self.letters))]).tobytes()
            if tail:
                known[word] = known[stem] + known[tail]
        if rest:
            found = self.tokenizer.encode_batch([word.decode() for word in rest], add_special_tokens=False)
            known.update(zip(rest, (array("I", x.ids).tobytes() for x in found)))


_ENCODERS: dict[tuple, WordEncoder] = {}


def word_encoder(path: str, end_id: int) -> WordEncoder:
    """The worker's encoder for a vocabulary file, made on first use."""
    if (path, end_id) not in _ENCODERS:
        _ENCODERS[path, end_id] = WordEncoder(path, end_id)
    return _ENCODERS[path, end_id]
