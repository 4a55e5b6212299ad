"""Immutable, JSON-serializable settings that can be saved alongside a result."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping
from typing import Any, dataclass_transform

_TYPES: dict[str, type] = {}


@dataclass_transform(frozen_default=True)
def setting(cls: type) -> type:
    """Make a class a frozen dataclass and register it by name for ``from_json``."""
    _TYPES[cls.__name__] = dataclasses.dataclass(frozen=True)(cls)
    return cls


def to_json(value: Any) -> Any:
    """Recursively convert settings to JSON-serializable values."""
    if dataclasses.is_dataclass(value):
        fields = {
            field.name: getattr(value, field.name)
            for field in dataclasses.fields(value)
        }
        return {"type": type(value).__name__, **to_json(fields)}
    if isinstance(value, Mapping):
        return {key: to_json(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [to_json(item) for item in value]
    return value


def from_json(value: Any) -> Any:
    """Deserialize the output of ``to_json``; omitted fields take their defaults."""
    if isinstance(value, list):
        return tuple(from_json(item) for item in value)
    if not isinstance(value, dict):
        return value
    fields = {key: from_json(item) for key, item in value.items()}
    if not isinstance(fields.get("type"), str):
        return fields
    name = fields.pop("type")
    if name not in _TYPES:
        raise ValueError(
            f"unknown settings type {name!r}; known types: {sorted(_TYPES)}"
        )
    return _TYPES[name](**fields)
