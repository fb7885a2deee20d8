"""ChatML turn format: `<|im_start|>`, role, line feed, text, `<|im_end|>`, line feed.

To prevent special token injection, every "<|" in a role or text is escaped by inserting a
backslash. Already escaped sequences get an extra backslash, which keeps the escaping reversible.
"""

from __future__ import annotations

import re

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


def escape_text(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape_text(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """Escape a role, also percent-encoding line feeds because they delimit the role."""
    return escape_text(role.replace("%", "%25").replace("\n", "%0A"))


def unescape_role(role: str) -> str:
    return unescape_text(role).replace("%0A", "\n").replace("%25", "%")


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into unescaped (role, text) pairs."""
    return [
        (unescape_role(role), unescape_text(text))
        for role, text in _TURN.findall(formatted)
    ]
