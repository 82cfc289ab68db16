"""Find record boundaries in a JSON document.

Spark's JSON parser rejects an entire document if it has an overly long string, number or key, or deep nesting. This
module uses the standard library to scan values without converting them, so only syntax errors are rejected.
Documents can be streamed in chunks, in which case only the current chunk and item are held in memory.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress

# Text up to this length cannot exceed any of Spark's parser limits.
SAFE_CHARS = 1000

# A value's start offset in the document, its text, and whether it is plain (short and free of duplicate keys).
ArrayItem = tuple[int, str, bool]
# Consumes all items of an array and returns the sequence that represents it in the result.
ItemCollector = Callable[[Iterator[ArrayItem]], Sequence]
# The key path to a value, where None denotes an array item.
Path = tuple[str | None, ...]
# Predicate on a value's path and first character that decides whether to include it.
PathFilter = Callable[[Path, str], bool]

# On a truncated literal, number or escape, the decoder stops fewer than this many characters from the buffer's end.
_TOKEN_CHARS = 16
# Nesting levels at which skipping tries the decoder first. Each failed attempt may scan the entire buffer.
_MAX_DECODE_ATTEMPT_DEPTH = 8

_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_WHITESPACE = re.compile(r"[ \t\n\r]*")
_STRING_CONTENT = re.compile(r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+')
_PUNCTUATION = re.compile(r"[ \t\n\r]*(?:([\]}])|([,:]?)[ \t\n\r]*)")


def spans(items: Iterator[ArrayItem]) -> array:
    """Pack items into a flat array of (start offset, end offset, is_plain) triples."""
    return array(
        "q",
        (
            number
            for start, text, is_plain in items
            for number in (start, start + len(text), is_plain)
        ),
    )


def outline(
    text: str | Iterable[str],
    depth: int,
    allow_nan: bool = False,
    keep: ItemCollector = spans,
    wanted: PathFilter | None = None,
) -> dict:
    """Parse a document's object structure to `depth` levels. Raise ValueError unless it is a single JSON object.

    Arrays are collected with `keep`; all other values become None. For duplicate keys, the last value is used.
    Values rejected by `wanted` are syntax-checked but not retained: object members are omitted, and array items
    have empty text.
    """
    cursor = _JsonCursor(text, allow_nan)
    if cursor.punctuation() or not isinstance(
        result := cursor.outline(depth, keep, wanted or (lambda *_: True)), dict
    ):
        raise ValueError("no JSON object")
    if cursor.punctuation() or cursor.at < len(cursor.text):
        raise ValueError("text after the JSON object")
    return result


def members(record: str) -> list[tuple[str, str]]:
    """Split a JSON object into (key, JSON text) pairs so that Spark can parse each value separately."""
    cursor = _JsonCursor(record, allow_nan=True)
    values_by_key = {}
    for key in cursor.entries():
        _, value, is_plain = cursor.item()
        values_by_key[key] = value if is_plain else _normalize_json(value)
    return list(values_by_key.items())


def split_object_if_needed(value: str) -> list[tuple[str, str]] | None:
    """Return the `members` of an object that Spark may be unable to parse whole, or None for any other JSON value."""
    return (
        None
        if value[0] != "{" or _JsonCursor(value, allow_nan=True).item()[2]
        else members(value)
    )


def _normalize_json(value: str) -> str:
    """Normalize a JSON value by rounding a number to double precision or removing duplicate keys."""
    if value[0] in _CLOSING_BRACKETS:
        with suppress(ValueError, RecursionError):
            return json.dumps(json.loads(value))
    return value if value[0] in '"[{' else repr(float(value)).replace("inf", "1e999")


class _JsonCursor:
    """Streaming JSON scanner. `text` buffers the input that is still needed, and `at` is the position within it."""

    def __init__(self, text: str | Iterable[str], allow_nan: bool) -> None:
        self.text, self._pieces = (
            (text, ()) if isinstance(text, str) else ("", iter(text))
        )
        self.at = 0
        self._allow_nan = allow_nan
        self._is_plain = True
        # Document offsets of the buffer and of the item currently being scanned, if any.
        self._text_start, self._item_start = 0, None
        hooks = {
            "object_pairs_hook": self._note_keys,
            "parse_constant": self._check_constant,
        }
        self._decode = json.JSONDecoder(
            parse_int=len, parse_float=len, **hooks
        ).raw_decode

    def outline(
        self, depth: int, keep: ItemCollector, wanted: PathFilter, path: Path = ()
    ) -> dict | Sequence | None:
        if self._first() == "[":
            item_path = (*path, None)
            return keep(
                (
                    self.item()
                    if wanted(item_path, self._first())
                    else self._skipped_item()
                )
                for _ in self.entries()
            )
        if self._first() != "{" or not depth:
            self._skip()
            return None
        result = {}
        for key in self.entries():
            if wanted((*path, key), self._first()):
                result[key] = self.outline(depth - 1, keep, wanted, (*path, key))
            else:
                self._skip()
        return result

    def entries(self) -> Iterator[str]:
        """Advance to each value of the current object or array and yield its key. The caller must consume the value."""
        closing_bracket = self._enter()
        key = self._next_key(closing_bracket, after="")
        while key is not None:
            yield key
            key = self._next_key(closing_bracket, after=",")

    def item(self) -> ArrayItem:
        """Consume one value and return its offset, its text and whether it is plain."""
        self._item_start, self._is_plain = self._text_start + self.at, True
        try:
            self._pass_value()
        except RecursionError:
            self._skip()
        start, self._item_start = self._item_start, None
        text = self.text[start - self._text_start : self.at]
        return start, text, self._is_plain and len(text) <= SAFE_CHARS

    def punctuation(self) -> str:
        """Skip whitespace, and consume and return the next comma, colon or closing bracket, if any."""
        delimiter = ""
        while True:
            match = (_WHITESPACE if delimiter else _PUNCTUATION).match(
                self.text, self.at
            )
            self.at, delimiter = match.end(), delimiter or match[1] or match[2]
            if (
                self.at < len(self.text)
                or delimiter in _CLOSING_BRACKETS.values()
                or not self._read_on()
            ):
                return delimiter

    def _read_on(self) -> bool:
        """Discard consumed text and refill the buffer. Return False if the input is exhausted.

        The retained text at least doubles on each refill, so all retries on a long value take linear time in total.
        """
        consumed = (
            self.at if self._item_start is None else self._item_start - self._text_start
        )
        chunks = []
        chars_needed = len(self.text) - consumed
        for chunk in self._pieces:
            chunks.append(chunk)
            if (chars_needed := chars_needed - len(chunk)) < 0:
                break
        if chunks:
            self.text = "".join([self.text[consumed:], *chunks])
            self.at, self._text_start = self.at - consumed, self._text_start + consumed
        return bool(chunks)

    def _pass_value(self) -> object:
        """Decode one value, refilling the buffer and retrying if the value may be truncated."""
        while True:
            try:
                value, end = self._decode(self.text, self.at)
            except json.JSONDecodeError as error:
                # Unterminated strings are reported at their start; other errors are reported where decoding stopped.
                maybe_truncated = (
                    error.msg.startswith("Unterminated string")
                    or len(self.text) - error.pos < _TOKEN_CHARS
                )
                if not (maybe_truncated and self._read_on()):
                    raise
            else:
                if len(self.text) - end >= _TOKEN_CHARS or not self._read_on():
                    self.at = end
                    return value

    def _skipped_item(self) -> ArrayItem:
        start = self._text_start + self.at
        self._skip()
        return start, "", False

    def _skip(self) -> None:
        """Skip one value of any length or depth. Only a single key or number needs to fit in the buffer at a time."""
        bracket_stack = []
        while True:
            after = ","
            if self._first() == '"':
                self._skip_string()
            elif self._first() not in _CLOSING_BRACKETS:
                self._pass_value()
            elif (
                len(bracket_stack) >= _MAX_DECODE_ATTEMPT_DEPTH
                or not self._skip_if_at_hand()
            ):
                bracket_stack.append(self._enter())
                after = ""
            while bracket_stack and self._next_key(bracket_stack[-1], after) is None:
                bracket_stack.pop()
                after = ","
            if not bracket_stack:
                return

    def _skip_if_at_hand(self) -> bool:
        """Skip an object or array in one step if it is fully buffered, and return whether that succeeded."""
        try:
            _, self.at = self._decode(self.text, self.at)
        except (json.JSONDecodeError, RecursionError):
            return False
        return True

    def _skip_string(self) -> None:
        self.at += 1
        while True:
            self.at = _STRING_CONTENT.match(self.text, self.at).end()
            if self._first() == '"':
                self.at += 1
                return
            if len(self.text) - self.at >= _TOKEN_CHARS or not self._read_on():
                raise ValueError(f"broken string at {self._text_start + self.at}")

    def _first(self) -> str:
        return self.text[self.at : self.at + 1]

    def _enter(self) -> str:
        self.at += 1
        return _CLOSING_BRACKETS[self.text[self.at - 1]]

    def _next_key(self, closing_bracket: str, after: str) -> str | None:
        """Advance to the next value and return its key: an empty string in an array, or None at the closing bracket."""
        delimiter = self.punctuation()
        if delimiter == closing_bracket:
            return None
        if delimiter != after:
            raise ValueError(f"unexpected text at {self._text_start + self.at}")
        if closing_bracket == "]":
            return ""
        key = self._pass_value()
        if not isinstance(key, str) or self.punctuation() != ":":
            raise ValueError(f"no key before {self._text_start + self.at}")
        # An escape sequence can produce a lone surrogate, which cannot be encoded as UTF-8.
        return key.encode(errors="replace").decode()

    def _note_keys(self, pairs: list[tuple]) -> None:
        if len(dict(pairs)) < len(pairs):
            self._is_plain = False

    def _check_constant(self, name: str) -> None:
        if name != "NaN" or not self._allow_nan:
            raise ValueError(f"{name} is not JSON")
