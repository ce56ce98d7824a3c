"""Encoding texts with the tokenizers library inside Spark tasks.

Sub-word splitting starts anew after each word, so a text's ids are the ids of its words
one after the other. ``WordEncoder`` therefore encodes each distinct word once per worker
and looks up repeats, which is several times faster on running text.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from pathlib import Path
from struct import pack

from tokenizers import Tokenizer, normalizers

# Unicode white space, as a regex class's content.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word with the white space before it; at a text's end, white space alone.
WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
MAX_WORDS, MAX_LENGTH = 250_000, 100

# CLIP's rules: composed, lower-case text is split into runs of letters, single digits and runs of other characters.
CLIP_NORMALIZER = ["NFC", "Replace", "Lowercase"]
CLIP_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Letters and digits, and ASCII punctuation, as regex classes' content.
LETTER, PUNCTUATION = "0-9A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u02af\u0400-\u0481", r"!-/:-@\[-`{-~"
# Text without combining characters, whose lower case is that of each character.
PLAIN = re.compile("[\\0-\u02af\u0400-\u0481\u2010-\u2027\u20ac]*")
# A word without white space, cut between a letter or digit and ASCII punctuation after it. From the first other
# character after a letter on, which might combine with it, the word stays whole.
REST = f"(?:[^{SPACE}{LETTER}{PUNCTUATION}][^{SPACE}]*)?"
PIECE = re.compile(f"[{LETTER}]+{REST}|[^{SPACE}{LETTER}]+[{LETTER}]*{REST}")


class WordEncoder:
    """Texts to ids, as little-endian unsigned 32-bit integers in bytes.

    Equals encoding whole texts for every tokenizer that never joins a character with white
    space after it, as is so for those that split text into words first. Special tokens'
    names in a text are ordinary text. Words of up to MAX_LENGTH characters are remembered in two
    generations of at most MAX_WORDS: when the newer is full it becomes the older, and words still
    in use move on. In scripts without spaces a "word" is a whole passage, which isn't kept.

    With CLIP's rules, texts are put in lower case first and punctuation is cut from words, so
    that "Word", "word" and "word," are encoded once."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.encode_special_tokens = True
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self.normalizer = tokenizer.normalizer if has_clip_rules(tokenizer) else None
        if self.normalizer:
            tokenizer.normalizer = normalizers.Sequence([])
        self.tokenizer = tokenizer
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        """The parts of a text that can be encoded one by one."""
        if not self.normalizer:
            return WORD.findall(text)
        return PIECE.findall(text.lower() if PLAIN.fullmatch(text) else self.normalizer.normalize_str(text))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for null."""
        out = []
        for text in texts:
            words = self.words(text or "")
            missing = set(words).difference(self.known)
            if len(self.known) + len(missing) > MAX_WORDS:
                self.older, self.known = self.known, {}
                missing = set(words)
            if missing:
                self.known |= {w: self.older[w] for w in missing if w in self.older}
                new = [w for w in missing if w not in self.known]
                for word, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                    self.known[word] = pack(f"<{len(e)}I", *e.ids)
            out.append(b"".join(map(self.known.__getitem__, words)))
            for word in [w for w in missing if len(w) > MAX_LENGTH]:
                del self.known[word]
        return out


def has_clip_rules(tokenizer: Tokenizer) -> bool:
    """Whether a tokenizer normalizes and splits texts as CLIP's does."""
    rules = json.loads(tokenizer.to_str())
    steps = (rules["normalizer"] or {}).get("normalizers", [])
    splits = (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
    return ([s["type"] for s in steps] == CLIP_NORMALIZER and steps[1]["pattern"] == {"Regex": r"\s+"}
            and steps[1]["content"] == " " and [s["type"] for s in splits] == ["Split", "ByteLevel"]
            and splits[0]["pattern"] == {"Regex": CLIP_SPLIT} and splits[0]["behavior"] == "Removed" and splits[0]["invert"]
            and not splits[1]["add_prefix_space"] and not splits[1]["use_regex"]
            and all(t["special"] for t in rules["added_tokens"]))


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON file, by default from the folder in TOKENIZER_DIR.

    It is read where the job is planned and travels with the tasks, so workers need no copy."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer's JSON text, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return WordEncoder(Tokenizer.from_str(definition))
