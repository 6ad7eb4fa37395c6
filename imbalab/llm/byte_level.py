"""What byte-level BPE tokenizer files have in common, and which kind a file is."""

from __future__ import annotations

import regex

#: How byte-level BPE splits a text into words; the pattern is part of the tokenizer format.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in byte order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def is_byte_level(spec: dict) -> bool:
    """Whether a parsed tokenizer file is plain byte-level BPE, without normalizer or word ends."""
    splitter, model = spec["pre_tokenizer"] or {}, spec["model"]
    return (model["type"] == "BPE" and splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space") and not spec["normalizer"] and not model.get("end_of_word_suffix"))


def word_end_pattern(spec: dict) -> str | None:
    """How a parsed tokenizer file finds its words, if it lower-cases them, drops white space and marks their ends; else null."""
    model, steps = spec["model"], (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    changes = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
    if (model["type"] != "BPE" or not model.get("end_of_word_suffix") or changes != ["NFC", "Replace", "Lowercase"]
            or [s["type"] for s in steps] != ["Split", "ByteLevel"] or not steps[0]["invert"] or steps[0]["behavior"] != "Removed" or steps[1]["add_prefix_space"]):
        return None
    return steps[0]["pattern"].get("Regex")
