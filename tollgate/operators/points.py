"""Datapoints of metrics payloads as flat columns, only those that a job asks for.

The payload is read where it lies and never leaves the task.  ``series`` is a digest
of what tells one metric series of a sender from another: resource, scope, metric
name, unit, kind and datapoint attributes.  Attributes are sets of keys and typed values,
so their order and repeats do not matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tollgate.functions import otlp_codec

DELTA = 1  # aggregation temporality
POINT_KEY = ["request_id", "resource_idx", "scope_idx", "metric_idx", "point_idx"]


def attribute_set(attributes) -> list[tuple[str, bytes]]:
    """Distinct keys with their values as bytes, in order; a value without content counts as none."""
    return sorted({(kv.key, kv.value.SerializeToString(deterministic=True)) for kv in attributes})


def digest(*parts) -> bytes:
    return hashlib.blake2b(repr(parts).encode(), digest_size=16).digest()


def _service_name(resource) -> str | None:
    value = next((kv.value for kv in resource.attributes if kv.key == "service.name"), None)
    return value.string_value if value is not None and value.WhichOneof("value") == "string_value" else None


def _number(kind: str, p) -> float | None:
    if kind in ("gauge", "sum"):
        held = p.WhichOneof("value")
        return float(getattr(p, held)) if held else None
    return p.sum if p.HasField("sum") else None


def _signed(n: int) -> int:
    """An unsigned 64-bit number as Spark holds it."""
    return n - (1 << 64) if n >> 63 else n


def _power(exponent: float) -> float:
    return 2.0**exponent if exponent < 1024 else inf


def buckets(kind: str, p) -> list[tuple[float, float, int]] | None:
    """Lower edge, upper edge and count of each bucket in use; None if the edges do not fit the buckets.

    A sent minimum or maximum takes the place of an infinite edge.
    """
    if kind == "histogram":
        if len(p.bucket_counts) != len(p.explicit_bounds) + 1:
            return None
        found = list(zip([-inf, *p.explicit_bounds], [*p.explicit_bounds, inf], p.bucket_counts))
    elif kind == "exponential_histogram":
        step = 2.0**-p.scale
        found = [(-p.zero_threshold, p.zero_threshold, p.zero_count)]
        for side, sign in ((p.positive, 1), (p.negative, -1)):
            for i, n in enumerate(side.bucket_counts, side.offset):
                edges = sorted((sign * _power(i * step), sign * _power((i + 1) * step)))
                found.append((*edges, n))
    else:
        return None
    low, high = (getattr(p, side) if p.HasField(side) else edge for side, edge in (("min", -inf), ("max", inf)))
    return [(low if a == -inf else a, high if b == inf else b, _signed(n)) for a, b, n in found if n]


_ATTRIBUTES = "array<struct<key: string, value: binary>>"
_RESOURCE: dict[str, tuple[str, Callable]] = {
    "resource_idx": ("int", lambda i, r: i),
    "service_name": ("string", lambda i, r: _service_name(r.resource)),
    "resource_attributes": (_ATTRIBUTES, lambda i, r: attribute_set(r.resource.attributes)),
}
_SCOPE: dict[str, tuple[str, Callable]] = {"scope_idx": ("int", lambda i, s: i), "scope": ("string", lambda i, s: repr((s.scope.name, s.scope.version)))}
_METRIC: dict[str, tuple[str, Callable]] = {
    "metric_idx": ("int", lambda i, kind, m: i),
    "metric_name": ("string", lambda i, kind, m: m.name),
    "unit": ("string", lambda i, kind, m: m.unit),
    "kind": ("string", lambda i, kind, m: kind),
    "is_delta": ("boolean", lambda i, kind, m: getattr(getattr(m, kind), "aggregation_temporality", 0) == DELTA),
    "is_monotonic": ("boolean", lambda i, kind, m: kind == "sum" and m.sum.is_monotonic),
}
_POINT: dict[str, tuple[str, Callable]] = {
    "point_idx": ("int", lambda i, kind, p: i),
    "start_time_unix_nano": ("bigint", lambda i, kind, p: _signed(p.start_time_unix_nano)),
    "time_unix_nano": ("bigint", lambda i, kind, p: _signed(p.time_unix_nano)),
    "value": ("double", lambda i, kind, p: _number(kind, p)),
    "count": ("bigint", lambda i, kind, p: None if kind in ("gauge", "sum") else _signed(p.count)),
    "attributes": (_ATTRIBUTES, lambda i, kind, p: attribute_set(p.attributes)),
    "attributes_digest": ("binary", lambda i, kind, p: digest(attribute_set(p.attributes))),
    "buckets": ("array<struct<low: double, high: double, n: bigint>>", lambda i, kind, p: buckets(kind, p)),
}
_FIELDS = {**_RESOURCE, **_SCOPE, **_METRIC, **_POINT, "series": ("binary", None)}


def read_points(payload: bytes | None, columns: list[str]) -> list[tuple]:
    """The wanted ``columns`` of every datapoint of one payload, none if it does not decode."""
    try:
        request = otlp_codec.parse("metrics", payload)
    except Exception:  # whatever the parser raises for bytes that are no request
        return []
    request.DiscardUnknownFields()
    levels = [[(c, level[c][1]) for c in columns if c in level] for level in (_RESOURCE, _SCOPE, _METRIC, _POINT)]
    series, out = "series" in columns, []
    for r, resource in enumerate(request.resource_metrics):
        row = {c: get(r, resource) for c, get in levels[0]}
        of = attribute_set(resource.resource.attributes) if series else None
        for s, scope in enumerate(resource.scope_metrics):
            row |= {c: get(s, scope) for c, get in levels[1]}
            for m, metric in enumerate(scope.metrics):
                kind = metric.WhichOneof("data")
                if kind is None:
                    continue
                row |= {c: get(m, kind, metric) for c, get in levels[2]}
                named = digest(of, scope.scope.name, scope.scope.version, metric.name, metric.unit, kind) if series else None
                for i, point in enumerate(getattr(metric, kind).data_points):
                    row |= {c: get(i, kind, point) for c, get in levels[3]}
                    if series:
                        row["series"] = digest(named, attribute_set(point.attributes))
                    out.append(tuple(row[c] for c in columns))
    return out


def datapoints(requests: DataFrame, columns: list[str]) -> DataFrame:
    """One row per datapoint with the columns of ``requests``, without ``payload``, and ``columns``.

    Payloads that do not decode have no datapoints.
    """
    keep = [c for c in requests.columns if c != "payload"]
    added = T._parse_datatype_string(", ".join(f"{c} {_FIELDS[c][0]}" for c in columns))
    schema = T.StructType([requests.schema[c] for c in keep] + added.fields)
    arrow = to_arrow_schema(schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in otlp_codec.in_parts(batches):
            found = [read_points(payload, columns) for payload in batch.column("payload").to_pylist()]
            row = pa.array([i for i, points in enumerate(found) for _ in points], pa.int64())
            values = zip(*(p for points in found for p in points)) if len(row) else [[] for _ in columns]
            arrays = [pa.array(v, f.type) for v, f in zip(map(list, values), list(arrow)[len(keep) :])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(row).cast(arrow.field(c).type) for c in keep), *arrays], schema=arrow)

    return requests.mapInArrow(decode, schema)

