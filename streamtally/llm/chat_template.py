r"""The chat template: `<turn>role<body>content</turn>`, with a newline after each turn.

Attachments are rendered as `<image>`, `<audio>` or `<document>` placeholders. Control tags inside a
role or text are escaped by inserting a backslash after the `<`, even if they are already escaped.
For example, `</turn>` becomes `<\/turn>`. This prevents tag injection and is fully reversible.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from streamtally.llm.chat_parts import Audio, Document, Image, Part, Text

_CONTROL_TAG_LOOKAHEAD = r"(?=\\*(?:turn|body|/turn|image|audio|document)>)"
_TO_ESCAPE = re.compile(rf"<{_CONTROL_TAG_LOOKAHEAD}")
_ESCAPED = re.compile(rf"<\\{_CONTROL_TAG_LOOKAHEAD}")
_TURN_START = "<turn>"
_BODY_START = "<body>"
_TURN_END = "</turn>\n"
_MAX_ATTACHMENT_TOKENS = 1 << 31


def escape(text: str) -> str:
    """Escape all control tags in `text`."""
    return _TO_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _ESCAPED.sub("<", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the unescaped role and content of each turn in a formatted conversation."""
    for turn in formatted.split(_TURN_END)[:-1]:
        role, content = turn.removeprefix(_TURN_START).split(_BODY_START)
        yield unescape(role), unescape(content)


@dataclass(frozen=True)
class ChatTemplate:
    """Settings for which roles contribute to the loss and how many tokens attachments expand to.

    An attachment with an unknown or invalid size counts as one token, as does each turn delimiter.
    """

    trained_roles: frozenset[str] = frozenset({"assistant"})
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 512


class Attachment(NamedTuple):
    """Metadata for an attachment placeholder. `position` is its offset in code points."""

    position: int
    kind: str
    uri: str | None
    n_tokens: int


class TurnFormatter:
    """A part visitor that renders turns into a single string.

    Attributes:
        length: The number of code points written so far.
        loss_spans: The start and end offsets of each text span that contributes to the loss.
        attachments: One entry per placeholder, in order.
        texts: The escaped roles and texts, to be tokenized later.
        control_tokens: The total token count of turn delimiters and expanded attachments.
    """

    def __init__(self, template: ChatTemplate):
        self._template = template
        self._pieces: list[str] = []
        self._pending: list[str] = []
        self._is_trained = False
        self.length = self.turn_count = self.control_tokens = 0
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[Attachment] = []
        self.texts: list[str] = []

    @property
    def formatted(self) -> str:
        """The formatted text of all turns added so far."""
        return "".join(self._pieces)

    def add_turn(self, role: str, parts: Iterable[Part]) -> None:
        """Append one turn, visiting its parts in order."""
        self._write_control(_TURN_START)
        self._pending, self._is_trained = [role], False
        self._write_control(_BODY_START)
        self._is_trained = role in self._template.trained_roles
        for part in parts:
            part.accept(self)
        self._write_control(_TURN_END)
        self.turn_count += 1

    def visit_text(self, part: Text) -> None:
        # Buffer adjacent text parts and escape them together, since a control tag could span parts.
        self._pending.append(part.text)

    def visit_image(self, part: Image) -> None:
        patches = (
            max(side, 0) / self._template.patch_pixels
            for side in (part.width, part.height)
        )
        self._attach("image", part.uri, math.prod(map(math.ceil, patches)))

    def visit_audio(self, part: Audio) -> None:
        self._attach("audio", part.uri, part.seconds * self._template.tokens_per_second)

    def visit_document(self, part: Document) -> None:
        self._attach("document", part.uri, part.pages * self._template.tokens_per_page)

    def _attach(self, kind: str, uri: str | None, token_estimate: float) -> None:
        n_tokens = (
            math.ceil(token_estimate)
            if 0 < token_estimate < _MAX_ATTACHMENT_TOKENS
            else 1
        )
        placeholder = f"<{kind}>"
        self._write_control(placeholder, n_tokens)
        self.attachments.append(
            Attachment(self.length - len(placeholder), kind, uri, n_tokens)
        )

    def _write_control(self, tag: str, n_tokens: int = 1) -> None:
        text, self._pending = escape("".join(self._pending)), []
        if text:
            self.texts.append(text)
            if self._is_trained:
                self.loss_spans.append((self.length, self.length + len(text)))
        self._pieces += text, tag
        self.length += len(text) + len(tag)
        self.control_tokens += n_tokens
