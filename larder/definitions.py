"""Feature definitions: entities, sources, views and their TTLs, and services.

Definitions are plain value objects. Training and serving resolve feature names through the same
``Registry``, which prevents training-serving skew.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Literal, NamedTuple

from pyspark.sql.types import DataType, StructType

from larder.errors import DefinitionError
from larder.schemas import LONG, STRING, TIMESTAMP, schema


@dataclass(frozen=True)
class Entity:
    """A domain object that features describe, identified by one or more join keys."""

    name: str
    join_keys: tuple[str, ...]
    key_type: DataType = STRING
    description: str = ""


@dataclass(frozen=True)
class FeatureSource:
    """A source of timestamped feature rows.

    ``event_time`` records when a row's values were valid and ``created_time`` when it was written.
    The optional ``sequence`` is a numeric tiebreaker for rows where both timestamps are equal.

    A push source may declare a scheduled ``batch_source`` that supplies the same features with
    the same join keys and timestamp columns. The store then uses the latest row from either.
    """

    name: str
    entities: tuple[Entity, ...]
    event_time: str = "event_timestamp"
    created_time: str = "created_timestamp"
    sequence: str | None = None
    batch_source: FeatureSource | None = None

    @property
    def keys(self) -> list[str]:
        """The join keys of the source's entities."""
        return [key for entity in self.entities for key in entity.join_keys]

    @property
    def order(self) -> list[str]:
        """The sort columns that order an entity's rows by recency."""
        return [
            name for name in (self.event_time, self.created_time, self.sequence) if name
        ]

    def schema_with(self, views: Iterable[FeatureView]) -> StructType:
        """Build a schema of the join keys and sort columns, then the features of ``views``."""
        columns = {
            key: entity.key_type for entity in self.entities for key in entity.join_keys
        }
        columns |= {
            name: LONG if name == self.sequence else TIMESTAMP for name in self.order
        }
        columns |= {
            column.name: column.dataType for view in views for column in view.schema
        }
        return schema(**columns)


@dataclass(frozen=True, eq=False)
class FeatureView:
    """Stored features that share a source and a TTL. If ``ttl`` is None, they never expire."""

    name: str
    source: FeatureSource
    schema: StructType
    ttl: timedelta | None = None
    online: bool = True
    tags: Mapping[str, str] = field(default_factory=dict)
    description: str = ""

    def refs(self, *features: str) -> list[str]:
        """``view:feature`` names for the given features, or for all of them."""
        return [f"{self.name}:{feature}" for feature in features or self.schema.names]


def longest_ttl(views: Iterable[FeatureView]) -> timedelta | None:
    """Return the maximum TTL of ``views``, or None if any view has no TTL."""
    ttls = [view.ttl for view in views]
    return None if None in ttls else max(ttls)


@dataclass(frozen=True, eq=False)
class OnDemandView:
    """Features computed row by row from stored ``inputs`` and the caller's ``request`` columns.

    ``transform`` receives exactly these columns and its output must match ``schema`` exactly. In
    "columns" mode it takes and returns a dict of Spark columns, evaluated in the JVM. In "pandas"
    mode it maps a pandas DataFrame to one of the same length and runs on Arrow batches.
    """

    name: str
    inputs: Sequence[str]
    request: StructType
    schema: StructType
    transform: Callable
    mode: Literal["columns", "pandas"] = "columns"
    description: str = ""

    def refs(self, *features: str) -> list[str]:
        """``view:feature`` names for the given features, or for all of them."""
        return [f"{self.name}:{feature}" for feature in features or self.schema.names]


@dataclass(frozen=True, eq=False)
class FeatureService:
    """A group of views, referenced by name, whose features a model consumes."""

    name: str
    views: Sequence[str]
    tags: Mapping[str, str] = field(default_factory=dict)
    description: str = ""


class Feature(NamedTuple):
    """One column of a view."""

    view: FeatureView | OnDemandView
    name: str


@dataclass(frozen=True)
class FeatureSelection:
    """The requested features, plus the stored inputs required by their on-demand views."""

    features: tuple[Feature, ...]
    on_demand: Mapping[OnDemandView, tuple[Feature, ...]]

    @property
    def names(self) -> list[str]:
        """The output column names."""
        return [feature.name for feature in self.features]

    @property
    def by_source(self) -> dict[FeatureSource, list[Feature]]:
        """All stored features to fetch, including on-demand inputs, grouped by source."""
        inputs = [
            feature for features in self.on_demand.values() for feature in features
        ]
        grouped: dict[FeatureSource, list[Feature]] = {}
        for feature in dict.fromkeys([*self.features, *inputs]):
            if isinstance(feature.view, FeatureView):
                grouped.setdefault(feature.view.source, []).append(feature)
        return grouped

    @property
    def request_schema(self) -> StructType:
        """The required input schema: join keys and all request columns, even unused ones."""
        entities = [entity for source in self.by_source for entity in source.entities]
        columns = {
            key: entity.key_type for entity in entities for key in entity.join_keys
        }
        columns |= {
            col.name: col.dataType for view in self.on_demand for col in view.request
        }
        return schema(**columns)


class Registry:
    """A validated collection of feature views and services."""

    def __init__(
        self,
        views: Sequence[FeatureView | OnDemandView],
        services: Sequence[FeatureService] = (),
    ) -> None:
        _require_unique_names((view.name for view in views), "view")
        _require_unique_names((service.name for service in services), "service")
        self.views = {view.name: view for view in views}
        self.services = {service.name: service for service in services}
        _require_unique_names((source.name for source in self.sources), "source")
        for selector in (*self.services, *(view.refs() for view in views)):
            self.select(selector)

    @property
    def sources(self) -> list[FeatureSource]:
        """The distinct sources of all stored views."""
        stored_views = (
            view for view in self.views.values() if isinstance(view, FeatureView)
        )
        return list(dict.fromkeys(view.source for view in stored_views))

    def views_of(self, source: FeatureSource) -> list[FeatureView]:
        """Return the stored views that read ``source``, directly or as their batch source."""
        stored_views = (
            view for view in self.views.values() if isinstance(view, FeatureView)
        )
        return [
            view
            for view in stored_views
            if source in (view.source, view.source.batch_source)
        ]

    def with_view(self, view: FeatureView | OnDemandView) -> Registry:
        """Return a new registry with ``view`` added, replacing any view of the same name."""
        views = {**self.views, view.name: view}
        return Registry(list(views.values()), list(self.services.values()))

    def select(self, features: str | Sequence[str]) -> FeatureSelection:
        """Resolve one or more names, each that of a service or of the form ``view:feature``."""
        names = [features] if isinstance(features, str) else features
        selected = self._resolve([ref for name in names for ref in self._refs_of(name)])
        on_demand = dict.fromkeys(
            view for view, _ in selected if isinstance(view, OnDemandView)
        )
        return FeatureSelection(
            selected, {view: self._inputs_of(view) for view in on_demand}
        )

    def _refs_of(self, name: str) -> list[str]:
        if ":" in name:
            return [name]
        service = _get_definition(self.services, name, "service or view:feature name")
        return [
            ref
            for view in service.views
            for ref in _get_definition(self.views, view, "view").refs()
        ]

    def _inputs_of(self, view: OnDemandView) -> tuple[Feature, ...]:
        inputs = self._resolve(view.inputs)
        if any(isinstance(feature.view, OnDemandView) for feature in inputs):
            raise DefinitionError(f"the inputs of {view.name} must be stored features")
        _require_unique_names(
            [*(feature.name for feature in inputs), *view.request.names], "input"
        )
        return inputs

    def _resolve(self, refs: Sequence[str]) -> tuple[Feature, ...]:
        features = []
        for ref in refs:
            view_name, separator, name = ref.partition(":")
            if not separator:
                raise DefinitionError(f"{ref!r} is not of the form view:feature")
            view = _get_definition(self.views, view_name, "view")
            if name not in view.schema.names:
                raise DefinitionError(f"view {view_name} has no feature {name!r}")
            features.append(Feature(view, name))
        _require_unique_names((feature.name for feature in features), "feature")
        return tuple(features)


def _get_definition(definitions: Mapping, name: str, kind: str):
    if name not in definitions:
        raise DefinitionError(
            f"unknown {kind} {name!r}; there are: {', '.join(definitions)}"
        )
    return definitions[name]


def _require_unique_names(names: Iterable[str], kind: str) -> None:
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise DefinitionError(f"clashing {kind} name(s): {', '.join(duplicates)}")
