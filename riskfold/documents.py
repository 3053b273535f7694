"""JSON serialization of configurations and fitted parameters.

An object is serialized as ``{"type": "package.Class", "params": {...}}``. Functions use the same
format, with ``params`` present only for bound keyword arguments. Deserialization imports whatever
the document references and can execute arbitrary code, so only load trusted documents.
"""

from __future__ import annotations

import dataclasses
import inspect
import pkgutil
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.ml import Estimator


def to_document(value: Any) -> Any:
    """Serialize dataclasses, functions and MLlib estimators to dicts, lists and scalars."""
    if isinstance(value, Mapping):
        return {key: to_document(item) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return [to_document(item) for item in value]
    if value is None or isinstance(value, str | int | float):
        return value
    if inspect.isfunction(value):
        return {"type": get_import_path(value)}
    if isinstance(value, partial) and not value.args:
        return {
            "type": get_import_path(value.func),
            "params": to_document(value.keywords),
        }
    return {
        "type": get_import_path(type(value)),
        "params": to_document(_get_public_attributes(value)),
    }


def from_document(document: Any) -> Any:
    """Deserialize a document into the objects it describes."""
    if isinstance(document, list):
        return tuple(from_document(item) for item in document)
    if not isinstance(document, dict):
        return document
    if not (
        isinstance(document.get("type"), str) and document.keys() <= {"type", "params"}
    ):
        return {key: from_document(item) for key, item in document.items()}
    target = pkgutil.resolve_name(document["type"])
    params = from_document(document.get("params") or {})
    if inspect.isclass(target):
        return target(**params)
    return partial(target, **params) if params else target


def get_import_path(obj: Any) -> str:
    """Return the fully qualified import path of a class or function."""
    return f"{obj.__module__}.{obj.__qualname__}"


def _get_public_attributes(obj: Any) -> dict[str, Any]:
    if dataclasses.is_dataclass(obj):
        return {
            field.name: getattr(obj, field.name) for field in dataclasses.fields(obj)
        }
    if isinstance(obj, Estimator):
        explicit_params = filter(obj.isSet, obj.params)
        return {param.name: obj.getOrDefault(param) for param in explicit_params}
    return {
        name: value for name, value in vars(obj).items() if not name.startswith("_")
    }
