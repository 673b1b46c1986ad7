"""Cut texts where every byte-level or word tokenizer starts a new piece, and remember the pieces.

A space before a visible character always begins a new pre-token, so the parts between such
cuts can be tokenized on their own, and most of them occur again and again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadmart.llm.words import IS_SPACE

# Characters that are no white space in any Unicode version.  "<" is left out: it may begin a
# special string, before which white space is a piece of its own.
_VISIBLE = "!-;=-~¡-¬®-˿Α-ΡА-я一-鿿"
_CUT = re.compile(f" (?=[{_VISIBLE}])")
_NO_CUT = re.compile(f" (?![{_VISIBLE}])")


def units(text: str) -> list[str]:
    """Parts that are tokenized alike alone and in the text; all but the first follow a space, left out here."""
    return _CUT.split(text) if _NO_CUT.search(text) else text.split(" ")


class Memo:
    """Results by unit in two generations of at most ``size`` entries, so that frequent ones stay.

    ``compute`` takes a list of new units and returns their results in order.
    """

    def __init__(self, compute: Callable[[list], Iterable], size: int = 150_000):
        self.compute, self.size = compute, size
        self.recent: dict = {}
        self.older: dict = {}

    def fill(self, wanted: Iterable) -> dict:
        """A dict that has every wanted unit; it is good until the next call."""
        if len(self.recent) > self.size:
            self.older, self.recent = self.recent, {}
        missing = {key for key in wanted if key not in self.recent}
        self.recent.update((key, self.older[key]) for key in missing if key in self.older)
        new = [key for key in missing if key not in self.older]
        self.recent.update(zip(new, self.compute(new)))
        return self.recent


#: First bytes of characters before which a space begins a new piece: as above, but by blocks without white space.
_OPENS = np.zeros(256, bool)
_OPENS[[*range(0x21, 0x3C), *range(0x3D, 0x7F), *range(0xC3, 0xE0), *range(0xE4, 0xEE), *range(0xF0, 0xF5)]] = True


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts back to back, and where each begins and the last one ends; NULL is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _parts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def text_parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The units of all texts with their spaces, and the place of each text's first one (and of the end)."""
    data, offsets = _bytes_of(texts)
    opens = np.append(_OPENS[data], False)
    opens[offsets] = False  # the next text doesn't belong to a space at the end of this one
    cuts = np.flatnonzero((data == 0x20) & opens[1:])
    firsts = np.searchsorted(cuts, offsets) + np.arange(len(offsets))
    return _parts(data, np.sort(np.concatenate([offsets, cuts]))), firsts


_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK = np.zeros(256, bool)
_MARK[[*b".,;:!?"]] = True


def text_words(texts: pa.Array, before_marks: bool = False) -> tuple[pa.Array, np.ndarray]:
    """The parts of all texts between ASCII white space, and the place of each text's first one (and of the end).

    With ``before_marks``, punctuation after an ASCII letter begins a new part.
    """
    data, offsets = _bytes_of(texts)
    inside = ~IS_SPACE[data]
    begins = inside & ~np.append(False, inside[:-1])[:len(inside)]
    if before_marks:
        begins[1:] |= _MARK[data[1:]] & _LETTER[data[:-1]]
    starts = offsets[offsets < len(data)]
    begins[starts] = inside[starts]
    places = np.flatnonzero(begins)
    before = np.cumsum(inside) - inside
    return _parts(data[inside], np.append(before[places], inside.sum())), np.searchsorted(places, offsets)


def looked_up(parts: pa.Array, memo: Memo) -> tuple[memoryview, np.ndarray]:
    """The memo's bytes for all parts back to back, and where those of each part begin; each distinct part is looked up once."""
    coded = parts.dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    known = memo.fill(distinct)
    found = pa.array([known[part] for part in distinct], pa.large_binary()).take(coded.indices)
    return memoryview(found.buffers()[2] or b""), np.frombuffer(found.buffers()[1], np.int64)[:len(found) + 1]
