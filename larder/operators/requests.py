"""Bulk lookup requests: JSON payload validation, entity extraction and response serialization."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    format_string,
    get,
    isnull,
    lit,
    map_values,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from larder.functions import strict_json
from larder.functions.numbers import fill_null
from larder.operators.reshape import with_pushdown_barrier
from larder.schemas import STRING
from larder.session import truncate_lineage

OK = "ok"
UNKNOWN_ENDPOINT = "unknown_endpoint"
BAD_JSON = "bad_json"
BAD_FIELDS = "bad_fields"
UNEVEN_LISTS = "uneven_lists"
UNKNOWN_SERVICE = "unknown_service"

_MEMBERS, _FIELDS = "_members", "_fields"


def _any_null(record: Column, field_names: Sequence[str]) -> Column:
    return reduce(or_, (record[name].isNull() for name in field_names))


def _build_struct(fields: Mapping[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


class Payload(ABC):
    """An endpoint's payload format. ``read`` returns the struct that the other methods accept."""

    @abstractmethod
    def read(self, members: Column) -> Column:
        """Parse a JSON object into a typed struct. Missing or mistyped fields are null."""

    @abstractmethod
    def fault(self, fields: Column) -> Column:
        """Return the validation error code, or null if the payload is valid."""

    @abstractmethod
    def entity_count(self, fields: Column) -> Column:
        """Return the number of entities requested by a valid payload."""

    @abstractmethod
    def entities(self, fields: Column) -> Column:
        """Return the requested entities as an array of structs."""


@dataclass(frozen=True)
class IdList(Payload):
    """A ``{member: [id, ...]}`` payload with at least one ID. IDs become values of ``column``."""

    member: str
    column: str

    def read(self, members: Column) -> Column:
        return _build_struct(
            {"ids": strict_json.as_array(members[self.member], STRING)}
        )

    def fault(self, fields: Column) -> Column:
        ids = fields["ids"]
        return when(get(ids, 0).isNull() | exists(ids, isnull), BAD_FIELDS)

    def entity_count(self, fields: Column) -> Column:
        return array_size(fields["ids"])

    def entities(self, fields: Column) -> Column:
        return arrays_zip(fields["ids"].alias(self.column))


@dataclass(frozen=True, eq=False)
class Record(Payload):
    """A single-entity payload with its fields at the top level. All fields must be non-null."""

    schema: StructType

    def read(self, members: Column) -> Column:
        typed_fields = {
            f.name: strict_json.as_scalar(members[f.name], f.dataType)
            for f in self.schema
        }
        return _build_struct(typed_fields)

    def fault(self, fields: Column) -> Column:
        return when(_any_null(fields, self.schema.names), BAD_FIELDS)

    def entity_count(self, fields: Column) -> Column:
        return lit(1)

    def entities(self, fields: Column) -> Column:
        return array(fields)


@dataclass(frozen=True, eq=False)
class ServiceBatch(Payload):
    """A ``{"feature_service": name, "entities": {column: [value, ...]}}`` payload.

    The lists are zipped by position. Entities are extracted only for the service named by
    ``answered``, which requires the lists declared in ``schema``.
    """

    services: Sequence[str]
    answered: str | None = None
    schema: StructType | None = None

    def read(self, members: Column) -> Column:
        service = strict_json.as_scalar(members["feature_service"], STRING)
        entity_lists = strict_json.as_object(members["entities"])
        lengths = array_distinct(
            transform(map_values(entity_lists), strict_json.array_length)
        )
        fields = {"service": service, "lengths": lengths}
        if self.answered:
            typed_lists = {
                f.name: strict_json.as_array(entity_lists[f.name], f.dataType)
                for f in self.schema
            }
            fields["lists"] = when(service == self.answered, _build_struct(typed_lists))
        return _build_struct(fields)

    def fault(self, fields: Column) -> Column:
        service = fields["service"]
        lengths = fields["lengths"]
        error_code = (
            when(
                service.isNull() | fill_null(exists(lengths, isnull), True), BAD_FIELDS
            )
            .when(size(lengths) != 1, UNEVEN_LISTS)
            .when(~service.isin(list(self.services)), UNKNOWN_SERVICE)
        )
        if not self.answered:
            return error_code
        has_null_list = _any_null(fields["lists"], self.schema.names)
        return error_code.when((service == self.answered) & has_null_list, BAD_FIELDS)

    def entity_count(self, fields: Column) -> Column:
        return get(fields["lengths"], 0)

    def entities(self, fields: Column) -> Column:
        return arrays_zip(
            *(fields["lists"][name].alias(name) for name in self.schema.names)
        )


def _parse_and_validate(
    requests_df: DataFrame,
    payload_formats: Mapping[str, Payload],
    output_col: str,
    extract: Callable[[Payload, Column], Column],
) -> DataFrame:
    """Add a ``verdict`` column and, for valid requests, the ``extract`` result in ``output_col``.

    ``payload`` is set to null for valid requests. Batch input is parsed eagerly and materialized.
    A streaming query must be started inside the ``last_member_wins`` context.
    """
    members = col(_MEMBERS)
    is_valid = col("verdict") == OK
    parsed_fields = {}
    statuses = []
    extracted_values = []
    for i, (endpoint, payload_format) in enumerate(payload_formats.items()):
        matches_endpoint = col("endpoint") == endpoint
        fields = col(_FIELDS)[f"form_{i}"]
        parsed_fields[f"form_{i}"] = when(
            matches_endpoint & members.isNotNull(), payload_format.read(members)
        )
        status = when(fields.isNull(), BAD_JSON).otherwise(
            fill_null(payload_format.fault(fields), OK)
        )
        statuses.append(when(matches_endpoint, status))
        extracted_values.append(
            when(matches_endpoint & is_valid, extract(payload_format, fields))
        )
    output_exprs = {
        output_col: coalesce(*extracted_values),
        "payload": when(~is_valid, col("payload")),
    }
    with strict_json.last_member_wins(requests_df.sparkSession):
        validated_df = (
            requests_df.withColumn(
                _MEMBERS,
                with_pushdown_barrier(strict_json.parse_object(col("payload"))),
            )
            .withColumn(_FIELDS, with_pushdown_barrier(_build_struct(parsed_fields)))
            .withColumn("verdict", coalesce(*statuses, lit(UNKNOWN_ENDPOINT)))
            .withColumns(output_exprs)
            .drop(_MEMBERS, _FIELDS)
        )
        return (
            validated_df if validated_df.isStreaming else truncate_lineage(validated_df)
        )


def validate_requests(
    requests_df: DataFrame, payload_formats: Mapping[str, Payload]
) -> DataFrame:
    """Validate each request against the format for its ``endpoint`` and add a ``verdict`` column.

    Valid requests get ``num_entities`` and a null ``payload``; invalid ones keep their payload.
    """
    return _parse_and_validate(
        requests_df,
        payload_formats,
        "num_entities",
        lambda fmt, fields: fmt.entity_count(fields),
    )


def parse_requests(
    requests_df: DataFrame, endpoint: str, payload_format: Payload
) -> DataFrame:
    """Parse the requests for one endpoint and add a ``verdict`` column.

    Valid requests get ``entities`` and a null ``payload``; invalid ones keep their payload.
    """
    endpoint_df = requests_df.filter(col("endpoint") == endpoint)
    return _parse_and_validate(
        endpoint_df,
        {endpoint: payload_format},
        "entities",
        lambda fmt, fields: fmt.entities(fields),
    )


def filter_invalid_requests(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows of validated or parsed requests, with their payload and verdict."""
    return validated_df.filter(col("verdict") != OK).drop("num_entities", "entities")


def explode_entities(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed requests into one row per entity, with a zero-based ``entity_index``."""
    passthrough_cols = parsed_df.drop(
        "endpoint", "payload", "verdict", "entities"
    ).columns
    # A non-outer explode adds a filter on the array, which makes Spark evaluate the array twice.
    exploded_df = parsed_df.select(
        *passthrough_cols, posexplode_outer("entities").alias("entity_index", "entity")
    )
    return exploded_df.dropna(subset="entity_index").select(
        *passthrough_cols, "entity_index", "entity.*"
    )


def build_responses(
    features_df: DataFrame, columns: Sequence[str], metadata: Mapping[str, object]
) -> DataFrame:
    """Build one JSON ``response`` per request, preserving entity order and including null fields.

    Each group holds the entities of one payload, so its size is bounded by that of the request.
    """
    entity_json = to_json(struct(*columns), {"ignoreNullFields": "false"})
    sorted_entities = sort_array(
        collect_list(struct("entity_index", entity_json.alias("json")))
    )["json"]
    entity_count = count(lit(1)).cast("int").alias("num_entities")
    metadata_struct = struct(
        entity_count, *(lit(value).alias(name) for name, value in metadata.items())
    )
    response = format_string(
        '{"features":[%s],"metadata":%s}',
        array_join(sorted_entities, ","),
        to_json(metadata_struct),
    )
    return features_df.groupBy("request_id").agg(
        entity_count, response.alias("response")
    )
