"""All ready-made queries by name. Each takes a session and an input folder, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "sources",
    "cleaning",
    "plans",
    "quality",
    "web",
    "attribution",
    "crm",
    "identity",
    "sketches",
    "streaming",
    "models",
)

Query = Callable[..., DataFrame]


def get_area_queries(area: str) -> dict[str, Query]:
    """The public functions of the area's ``queries`` module, in the order in which it defines them."""
    module = import_module(f"funnelhouse.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
