"""Parse and validate a report job's JSON specification. This module depends only on the standard library.

    {"input": {"LocalInput": {"basePath": "exports", "salesFile": "sales.csv"}},
     "divisions": ["SHOES"],
     "granularity": {"Weekly": {}},
     "output": {"LocalOutput": {"path": "report", "format": "json"}},
     "options": {"retailWeeks": true, "filePerKey": true, "multiLine": true, "maxLost": 0.02}}

Field names are case-sensitive, and unknown fields are ignored.
"""

from __future__ import annotations

import json
from typing import NamedTuple

GRANULARITIES = ("Weekly", "Yearly")

# Default file names for the four exports, keyed by the field that overrides each.
DEFAULT_FILES = {
    "salesFile": "sales.csv",
    "calendarFile": "calendar.csv",
    "storeFile": "store.csv",
    "productFile": "product.csv",
}


class InvalidSpecError(ValueError):
    """The specification is missing or malformed. Messages include field names but never their values."""


class JobSpec(NamedTuple):
    """A validated specification. `files` follows the order of `DEFAULT_FILES`."""

    base_path: str
    files: tuple[str, ...]
    divisions: tuple[str, ...]
    granularity: str
    output_path: str
    output_format: str


class SpecSection:
    """A JSON object within a specification, along with its path for error messages."""

    def __init__(self, members: object, place: str = "specification"):
        if not isinstance(members, dict):
            raise InvalidSpecError(f"{place} must be an object")
        self.members = members
        self.place = place

    @classmethod
    def parse(cls, text: str | None) -> SpecSection:
        """Parse the JSON text and return its root object."""
        try:
            members = json.loads(
                text or "", parse_int=float, parse_constant=_reject_json_constant
            )
        except (ValueError, RecursionError) as error:
            raise InvalidSpecError(f"specification is not JSON: {error}") from None
        return cls(members)

    def has(self, name: str) -> bool:
        """Return whether the field is present and not null."""
        return self.members.get(name) is not None

    def section(self, name: str) -> SpecSection:
        """Return a required nested object."""
        return SpecSection(self.members.get(name), f"{self.place}.{name}")

    def text(self, name: str, default: str | None = None) -> str:
        """Return a string field, which is required unless a default is given."""
        value = self.members[name] if self.has(name) else default
        if not isinstance(value, str):
            raise InvalidSpecError(f"{self.place}.{name} must be a string")
        return _replace_lone_surrogates(value)

    def texts(self, name: str) -> tuple[str, ...]:
        """Return an optional array of strings, or an empty tuple if it is absent."""
        values = self.members[name] if self.has(name) else []
        if not isinstance(values, list) or not all(
            isinstance(value, str) for value in values
        ):
            raise InvalidSpecError(f"{self.place}.{name} must be an array of strings")
        return tuple(map(_replace_lone_surrogates, values))

    def choice(self, name: str, allowed: tuple[str, ...]) -> str:
        """Return the single key of an object such as {"Weekly": {}}. The key must be in `allowed`."""
        keys = list(self.section(name).members)
        if len(keys) != 1 or keys[0] not in allowed:
            raise InvalidSpecError(
                f"{self.place}.{name} must have exactly one member: {' or '.join(allowed)}"
            )
        return keys[0]

    def file_names(self) -> tuple[str, ...]:
        """Return the four export file names, using defaults for any that are omitted."""
        return tuple(
            self.text(field, default) for field, default in DEFAULT_FILES.items()
        )


def parse_spec(text: str | None) -> JobSpec:
    """Parse and validate a specification, applying defaults."""
    root = SpecSection.parse(text)
    source = root.section("input").section("LocalInput")
    target = root.section("output").section("LocalOutput")
    return JobSpec(
        base_path=source.text("basePath"),
        files=source.file_names(),
        divisions=root.texts("divisions"),
        granularity=root.choice("granularity", GRANULARITIES),
        output_path=target.text("path"),
        output_format=target.text("format"),
    )


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates with '?', as the JVM does. JSON allows them, but UTF-8 cannot encode them."""
    return text.encode("utf-8", "replace").decode("utf-8")
