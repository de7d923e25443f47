"""Typed content parts, and the visitor that renders them with the chat template.

A turn consists of ``<|role|>``, a newline, its content, ``</s>`` and a newline. An attachment is
rendered as a numbered placeholder such as ``<|image_1|>``. Control strings in text are reversibly
escaped by replacing their first character with a numeric character reference.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

END_OF_TURN = "</s>"
# Special tokens of this and other common chat templates, plus the escape prefix.
CONTROL_STRINGS = (
    "<|",
    "<s>",
    "</s>",
    "<unk>",
    "<<SYS>>",
    "<</SYS>>",
    "[INST]",
    "[/INST]",
    "&#",
)

_CONTROL_START = re.compile(
    "|".join(
        f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in CONTROL_STRINGS
    )
)
_INVALID_ROLE_CHARS = re.compile("[^A-Za-z]")
_CHAR_REFERENCE = re.compile("&#([0-9]+);")
_TURN = re.compile(rf"<\|([^|]*)\|>\n(.*?){END_OF_TURN}\n", re.DOTALL)
_PLACEHOLDER = re.compile(r"<\|[a-z]+_([0-9]+)\|>")
_MARKER_TOKENS = 4


@dataclass(frozen=True)
class TokenCosts:
    """Encoder settings for counting attachment tokens. Unknown sizes fall back to the defaults."""

    patch_pixels: int = 28
    max_image_side: int = 1344
    default_image_side: int = 448
    tokens_per_second: int = 25
    default_seconds: float = 30.0
    tokens_per_page: int = 256


@dataclass(frozen=True)
class Text:
    """Plain text."""

    text: str

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Attachment:
    """External content stored at ``reference``."""

    reference: str | None
    caption: str | None


@dataclass(frozen=True)
class Image(Attachment):
    """An image attachment and its dimensions in pixels."""

    width: int | None
    height: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio(Attachment):
    """An audio attachment and its duration."""

    seconds: float | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document(Attachment):
    """A document attachment and its page count."""

    pages: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document


def part_from(fields: dict | None) -> Part:
    """Convert a struct to a typed part. An unknown type with a reference becomes a document."""
    match fields:
        case None:
            return Text("")
        case {"type": "image"}:
            return Image(
                fields["reference"], fields["text"], fields["width"], fields["height"]
            )
        case {"type": "audio"}:
            return Audio(fields["reference"], fields["text"], fields["seconds"])
        case {"type": "document"} | {"reference": str()} if fields["type"] != "text":
            return Document(fields["reference"], fields["text"], fields["pages"])
        case _:
            return Text(fields["text"] or "")


class Flattener:
    """Visits the parts of successive turns and builds their text, loss mask and attachment list."""

    def __init__(self, count_tokens: Callable[[str], int], costs: TokenCosts):
        self._count_tokens = count_tokens
        self._costs = costs
        self._written: list[str] = []
        self._pending: list[str] = []
        self.n_turns = self.n_chars = self.n_tokens = 0
        self.loss_spans: list[dict] = []
        self.attachments: list[dict] = []

    @property
    def text(self) -> str:
        """The rendered text of all turns added so far."""
        return "".join(self._written)

    def add_turn(self, role: str, parts: Iterable[Part], is_trained: bool) -> None:
        """Append a turn. If ``is_trained``, record a loss span covering only its content."""
        self._write(f"<|{_INVALID_ROLE_CHARS.sub(_to_char_reference, role)}|>\n")
        start = self.n_chars
        for part in parts:
            part.accept(self)
        self._write_pending()
        if is_trained:
            self.loss_spans.append({"start": start, "end": self.n_chars})
        self._write(f"{END_OF_TURN}\n")
        self.n_turns += 1
        self.n_tokens += _MARKER_TOKENS

    def visit_text(self, part: Text) -> None:
        """Buffer text so adjacent parts are escaped together, as a control string may span them."""
        self._pending.append(part.text)

    def visit_image(self, part: Image) -> None:
        """Add an image, counting one token per patch after downscaling to ``max_image_side``."""
        costs = self._costs
        sides = [
            _size(side, costs.default_image_side) for side in (part.width, part.height)
        ]
        longest = max(*sides, costs.max_image_side)
        scale = Fraction(costs.max_image_side, longest * costs.patch_pixels)
        patches = (math.ceil(side * scale) for side in sides)
        self._attach("image", part, math.prod(patches))

    def visit_audio(self, part: Audio) -> None:
        """Add an audio attachment, counting tokens by duration."""
        seconds = _size(part.seconds, self._costs.default_seconds)
        self._attach("audio", part, math.ceil(seconds * self._costs.tokens_per_second))

    def visit_document(self, part: Document) -> None:
        """Add a document, counting tokens by number of pages."""
        self._attach(
            "document", part, _size(part.pages, 1) * self._costs.tokens_per_page
        )

    def _attach(self, kind: str, part: Attachment, n_tokens: int) -> None:
        self._write_pending()
        placeholder = f"<|{kind}_{len(self.attachments) + 1}|>"
        metadata = {"type": kind, "reference": part.reference, "caption": part.caption}
        self.attachments.append(
            metadata | {"start": self.n_chars, "n_tokens": n_tokens}
        )
        self._write(placeholder)
        self.n_tokens += n_tokens

    def _write_pending(self) -> None:
        escaped = escape("".join(self._pending))
        self._pending.clear()
        self._write(escaped)
        self.n_tokens += self._count_tokens(escaped)

    def _write(self, text: str) -> None:
        self._written.append(text)
        self.n_chars += len(text)


def escape(text: str) -> str:
    """Escape all control strings in the text."""
    return _CONTROL_START.sub(_to_char_reference, text)


def unescape(text: str) -> str:
    """Decode numeric character references, reversing ``escape``."""
    return _CHAR_REFERENCE.sub(lambda match: chr(int(match[1])), text)


def parse_turns(text: str, attachments: list[dict]) -> Iterator[tuple[str, str]]:
    """Yield the role and content of each turn in the formatted text."""
    for role, content in _TURN.findall(text):
        yield unescape(role), restore_markdown(content, attachments)


def restore_markdown(content: str, attachments: list[dict]) -> str:
    """Unescape formatted content and replace attachment placeholders with Markdown embeds."""
    parts = _PLACEHOLDER.split(content)
    embedded = (attachments[int(number) - 1] for number in parts[1::2])
    parts[1::2] = [
        f"![{item['caption'] or ''}]({item['reference'] or ''})" for item in embedded
    ]
    parts[::2] = map(unescape, parts[::2])
    return "".join(parts)


def _to_char_reference(match: re.Match) -> str:
    return f"&#{ord(match[0])};"


def _size(value: float | None, default: float) -> float:
    return value if value is not None and 0 < value < 2**31 else default
