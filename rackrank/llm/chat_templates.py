"""A chat template whose output can be parsed losslessly for any message content."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

# Double each backslash, and insert one after the "<" of a control tag so it is not parsed as one.
_TO_ESCAPE = re.compile(r"(?=\\)|(?<=<)(?=/?turn>|text>)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\\", text) if "\\" in text or "<" in text else text


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render_marked(messages: Sequence[Mapping[str, str]]) -> str:
    """Render each message as ``<turn>role<text>content</turn>`` followed by a newline."""
    return "".join(
        f"<turn>{escape(message['role'])}<text>{escape(message['content'])}</turn>\n"
        for message in messages
    )


def parse_marked(formatted: str) -> list[tuple[str, str]]:
    """Parse the output of :func:`render_marked` into ``(role, content)`` pairs."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN.findall(formatted)
    ]
