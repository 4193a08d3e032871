"""Splitting a text where its tokenizer always splits, and remembering the parts.

Running text repeats its words, so encoding each distinct word once per worker
and looking the rest up costs a fraction of encoding every text as a whole. A
text may only be cut where no token can reach across the cut.
"""

from __future__ import annotations

from collections.abc import Callable

# Characters that some engine counts as white space.
ASCII_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "
OTHER_SPACE = "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))

# Marks that pre-tokenizers split from the letters before them.
STOPS = tuple(".,;:!?")


class Memo(dict):
    """Results of ``work`` by key, bounded in number and in the length of its keys.

    Half of ``size`` is in use; when that half is full, it becomes the old half,
    from which keys that are asked for again move over, and the rest is dropped.
    Keys over ``longest`` characters are worked out each time and never kept.
    """

    def __init__(self, work: Callable, size: int = 600_000, longest: int = 40):
        super().__init__()
        self.work, self.half, self.longest, self.old = work, size // 2, longest, {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.work(key)
        if len(key) <= self.longest:
            if len(self) >= self.half:
                self.old = dict(self)
                self.clear()
            self[key] = value
        return value


def spaces_stand_alone(text: str) -> bool:
    """True when every space in ``text`` follows a character other than white space."""
    return (text[:1] != " " and not any(c + " " in text for c in ASCII_SPACE)
            and (text.isascii() or not any(c + " " in text for c in OTHER_SPACE)))


def space_led_parts(text: str) -> list[str]:
    """Cut ``text`` before each space that follows a character other than white space.

    The parts joined give the text. Byte-level tokenizers whose pre-tokens take
    at most one leading space never join characters across such a cut.
    """
    part, *rest = text.split(" ")
    parts = []
    for word in rest:
        if part and not part[-1].isspace():
            parts.append(part)
            part = ""
        part += " " + word
    return [*parts, part] if part else parts
