"""Typed content parts of a chat turn, and their visitor interface."""

from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import Any, Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from streamtally.functions.columns import ColumnLike, as_column


@dataclass(frozen=True)
class Text:
    """Plain text."""

    text: str = ""

    def accept(self, visitor: "PartVisitor") -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    """An image referenced by URI, with its dimensions in pixels."""

    uri: str | None = None
    width: int = 0
    height: int = 0

    def accept(self, visitor: "PartVisitor") -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    """An audio clip referenced by URI, with its duration in seconds."""

    uri: str | None = None
    seconds: float = 0.0

    def accept(self, visitor: "PartVisitor") -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    """A document referenced by URI, with its page count."""

    uri: str | None = None
    pages: int = 0

    def accept(self, visitor: "PartVisitor") -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document

_PART_TYPES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


class PartVisitor(Protocol):
    """Visitor interface with one method per part type."""

    def visit_text(self, part: Text) -> None: ...

    def visit_image(self, part: Image) -> None: ...

    def visit_audio(self, part: Audio) -> None: ...

    def visit_document(self, part: Document) -> None: ...


def typed_part(struct: Mapping[str, Any] | None) -> Part:
    """Deserialize a struct into the part type named by its `kind` field.

    Missing and null fields use their defaults. A null struct becomes an empty `Text`. An unknown
    kind falls back to `Document` if the struct has a `uri`, and to `Text` otherwise.
    """
    values = {
        name: value for name, value in (struct or {}).items() if value is not None
    }
    part_cls = _PART_TYPES.get(
        values.get("kind"), Document if "uri" in values else Text
    )
    return part_cls(
        **{
            field.name: values[field.name]
            for field in fields(part_cls)
            if field.name in values
        }
    )


def text_parts(text: ColumnLike) -> Column:
    """Wrap a text column in a `parts` array containing a single text part."""
    return array(F.struct(lit("text").alias("kind"), as_column(text).alias("text")))
