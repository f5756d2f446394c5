"""Cutting texts into chunks that a byte-level tokenizer encodes alike alone.

The word pattern of byte-level BPE always ends a word where letters and digits
meet other signs or white space. So a text's ids are the ids of its chunks in
order, and each different chunk is encoded once.
"""

from __future__ import annotations

import re

#: Unicode white space, as the inside of a character class.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters and digits, with one blank or apostrophe before them; other signs,
# with one blank before them; white space, but for a blank that a word takes.
_CHUNK = re.compile(rf"[ ']?[^\W_]+| ?(?:[^\w{SPACE}]|_)+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

#: Different chunks that one Python process remembers; then it starts anew.
REMEMBERED = 500_000


def chunks(text: str) -> list[str]:
    return _CHUNK.findall(text)
