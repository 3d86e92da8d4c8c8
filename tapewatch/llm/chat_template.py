"""Chat template for rendering typed content parts as text and parsing that text back into turns.

    <turn user>What does this show? <image 0/></turn>
    <turn assistant>That 1 &lt; 2.</turn>

All control markers use angle brackets. In text and roles, ``&``, ``<`` and ``>`` are escaped as
HTML entities, so content cannot be mistaken for a marker and round-trips losslessly.
"""

import html
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

_TURN_END = "</turn>"
_TURN = re.compile(rf"<turn ([^>]*)>(.*?){_TURN_END}\n", re.DOTALL)


def escape(text: str) -> str:
    return html.escape(text, quote=False)


def unescape(text: str) -> str:
    return text.replace("&lt;", "<").replace("&gt;", ">").replace("&amp;", "&")


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse formatted text into (role, content) pairs, leaving attachment placeholders in place."""
    for role, content in _TURN.findall(formatted):
        yield unescape(role), unescape(content)


@dataclass(frozen=True)
class ChatStyle:
    """Configuration for loss masking and attachment token counts.

    The loss covers text from `trained_roles`, plus the end-of-turn marker if `train_on_turn_end` is set.
    An image uses one token per square patch of side `patch_pixels`. An attachment with a missing or
    invalid size falls back to `unknown_tokens`.
    """

    trained_roles: Sequence[str] = ("assistant",)
    train_on_turn_end: bool = False
    patch_pixels: int = 28
    tokens_per_second: float = 25
    tokens_per_page: int = 1024
    unknown_tokens: int = 256


@dataclass
class Transcript:
    """A visitor that renders content parts in order, tracking loss spans and attachments.

    Offsets are in characters. `runs` holds the text between placeholders, which is the tokenizer's input.
    """

    style: ChatStyle
    n_turns: int = 0
    length: int = 0
    loss_spans: list[tuple[int, int]] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    _pieces: list[str] = field(default_factory=list)
    _is_trained: bool = False

    @property
    def text(self) -> str:
        return "".join(self._pieces)

    @property
    def runs(self) -> list[str]:
        text = self.text
        starts = [0, *(attachment["end"] for attachment in self.attachments)]
        ends = [*(attachment["start"] for attachment in self.attachments), self.length]
        return [text[start:end] for start, end in zip(starts, ends)]

    def add_turn(self, role: str, parts: Sequence[dict]) -> None:
        self._is_trained = role in self.style.trained_roles
        self._write(f"<turn {escape(role)}>")
        for part in parts:
            self.visit(part)
        self._write(_TURN_END, self._is_trained and self.style.train_on_turn_end)
        self._write("\n")
        self.n_turns += 1

    def visit(self, part: dict) -> None:
        """Dispatch to the visitor method for the part's type. A missing type defaults to text."""
        getattr(self, f"visit_{part.get('type') or 'text'}", self.visit_file)(part)

    def visit_text(self, part: dict) -> None:
        self._write(escape(part.get("text") or ""), self._is_trained)

    def visit_image(self, part: dict) -> None:
        patch_cols, patch_rows = (
            math.ceil(_get_attachment_size(part, dim) / self.style.patch_pixels)
            for dim in ("width", "height")
        )
        self._attach("image", part, patch_cols * patch_rows)

    def visit_audio(self, part: dict) -> None:
        self._attach(
            "audio",
            part,
            math.ceil(
                _get_attachment_size(part, "seconds") * self.style.tokens_per_second
            ),
        )

    def visit_document(self, part: dict) -> None:
        self._attach(
            "document",
            part,
            math.ceil(_get_attachment_size(part, "pages")) * self.style.tokens_per_page,
        )

    def visit_file(self, part: dict) -> None:
        """Render any other part type as a generic file attachment, preserving its position and URI."""
        self._attach("file", part, 0)

    def _attach(self, attachment_type: str, part: dict, n_tokens: int) -> None:
        start = self.length
        self._write(f"<{attachment_type} {len(self.attachments)}/>")
        n_tokens = n_tokens or self.style.unknown_tokens
        self.attachments.append(
            {
                "type": attachment_type,
                "uri": part.get("uri"),
                "start": start,
                "end": self.length,
                "n_tokens": n_tokens,
            }
        )

    def _write(self, text: str, include_in_loss: bool = False) -> None:
        if include_in_loss and text:
            self.loss_spans.append((self.length, self.length + len(text)))
        self._pieces.append(text)
        self.length += len(text)


def _get_attachment_size(part: dict, field_name: str) -> float:
    """Return the given size field of an attachment, or 0 if it is missing or out of range."""
    value = part.get(field_name) or 0
    return value if 0 < value < 2**31 else 0
