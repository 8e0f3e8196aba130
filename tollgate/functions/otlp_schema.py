"""OTLP v1 protobuf message classes, built at import time from descriptors.

No generated OTLP package is installed, and Spark's protobuf connector is not
on the classpath, so the message types are declared here as descriptor data
and turned into classes by the protobuf runtime (the upb C parser does the
actual wire decoding).  The field names and numbers below are those of the
public OpenTelemetry protocol, version 1 (common, resource, metrics, logs and
the two collector export requests).  Scalars that carry presence are declared
``optional`` so a decoder can tell "absent" from a zero value; this does not
change the wire format.

Everything is built lazily once per Python worker process.
"""

from __future__ import annotations

import threading

from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

_F = descriptor_pb2.FieldDescriptorProto

# Short names for the descriptor field types used by OTLP.
_T = {
    "string": _F.TYPE_STRING,
    "bytes": _F.TYPE_BYTES,
    "bool": _F.TYPE_BOOL,
    "int64": _F.TYPE_INT64,
    "uint32": _F.TYPE_UINT32,
    "uint64": _F.TYPE_UINT64,
    "sint32": _F.TYPE_SINT32,
    "fixed32": _F.TYPE_FIXED32,
    "fixed64": _F.TYPE_FIXED64,
    "sfixed64": _F.TYPE_SFIXED64,
    "double": _F.TYPE_DOUBLE,
    "enum": _F.TYPE_ENUM,
    "message": _F.TYPE_MESSAGE,
}

# OTLP v1 message layouts: message -> [(field, number, type, label, oneof)].
# label: "" singular, "*" repeated, "?" proto3 optional; type names starting
# with "." are message or enum references.
OTLP_MESSAGES = {
    "AnyValue": [
        ("string_value", 1, "string", "", "value"),
        ("bool_value", 2, "bool", "", "value"),
        ("int_value", 3, "int64", "", "value"),
        ("double_value", 4, "double", "", "value"),
        ("array_value", 5, ".otlp.ArrayValue", "", "value"),
        ("kvlist_value", 6, ".otlp.KeyValueList", "", "value"),
        ("bytes_value", 7, "bytes", "", "value"),
    ],
    "ArrayValue": [("values", 1, ".otlp.AnyValue", "*", None)],
    "KeyValueList": [("values", 1, ".otlp.KeyValue", "*", None)],
    "KeyValue": [
        ("key", 1, "string", "", None),
        ("value", 2, ".otlp.AnyValue", "", None),
    ],
    "InstrumentationScope": [
        ("name", 1, "string", "", None),
        ("version", 2, "string", "", None),
        ("attributes", 3, ".otlp.KeyValue", "*", None),
        ("dropped_attributes_count", 4, "uint32", "", None),
    ],
    "Resource": [
        ("attributes", 1, ".otlp.KeyValue", "*", None),
        ("dropped_attributes_count", 2, "uint32", "", None),
    ],
    # metrics
    "ExportMetricsServiceRequest": [
        ("resource_metrics", 1, ".otlp.ResourceMetrics", "*", None),
    ],
    "ResourceMetrics": [
        ("resource", 1, ".otlp.Resource", "", None),
        ("scope_metrics", 2, ".otlp.ScopeMetrics", "*", None),
        ("schema_url", 3, "string", "", None),
    ],
    "ScopeMetrics": [
        ("scope", 1, ".otlp.InstrumentationScope", "", None),
        ("metrics", 2, ".otlp.Metric", "*", None),
        ("schema_url", 3, "string", "", None),
    ],
    "Metric": [
        ("name", 1, "string", "", None),
        ("description", 2, "string", "", None),
        ("unit", 3, "string", "", None),
        ("gauge", 5, ".otlp.Gauge", "", "data"),
        ("sum", 7, ".otlp.Sum", "", "data"),
        ("histogram", 9, ".otlp.Histogram", "", "data"),
        ("exponential_histogram", 10, ".otlp.ExponentialHistogram", "", "data"),
        ("summary", 11, ".otlp.Summary", "", "data"),
        ("metadata", 12, ".otlp.KeyValue", "*", None),
    ],
    "Gauge": [("data_points", 1, ".otlp.NumberDataPoint", "*", None)],
    "Sum": [
        ("data_points", 1, ".otlp.NumberDataPoint", "*", None),
        ("aggregation_temporality", 2, "int32enum", "", None),
        ("is_monotonic", 3, "bool", "", None),
    ],
    "Histogram": [
        ("data_points", 1, ".otlp.HistogramDataPoint", "*", None),
        ("aggregation_temporality", 2, "int32enum", "", None),
    ],
    "ExponentialHistogram": [
        ("data_points", 1, ".otlp.ExponentialHistogramDataPoint", "*", None),
        ("aggregation_temporality", 2, "int32enum", "", None),
    ],
    "Summary": [("data_points", 1, ".otlp.SummaryDataPoint", "*", None)],
    "NumberDataPoint": [
        ("attributes", 7, ".otlp.KeyValue", "*", None),
        ("start_time_unix_nano", 2, "fixed64", "", None),
        ("time_unix_nano", 3, "fixed64", "", None),
        ("as_double", 4, "double", "", "value"),
        ("as_int", 6, "sfixed64", "", "value"),
        ("exemplars", 5, ".otlp.Exemplar", "*", None),
        ("flags", 8, "uint32", "", None),
    ],
    "HistogramDataPoint": [
        ("attributes", 9, ".otlp.KeyValue", "*", None),
        ("start_time_unix_nano", 2, "fixed64", "", None),
        ("time_unix_nano", 3, "fixed64", "", None),
        ("count", 4, "fixed64", "", None),
        ("sum", 5, "double", "?", None),
        ("bucket_counts", 6, "fixed64", "*", None),
        ("explicit_bounds", 7, "double", "*", None),
        ("exemplars", 8, ".otlp.Exemplar", "*", None),
        ("flags", 10, "uint32", "", None),
        ("min", 11, "double", "?", None),
        ("max", 12, "double", "?", None),
    ],
    "ExponentialHistogramDataPoint": [
        ("attributes", 1, ".otlp.KeyValue", "*", None),
        ("start_time_unix_nano", 2, "fixed64", "", None),
        ("time_unix_nano", 3, "fixed64", "", None),
        ("count", 4, "fixed64", "", None),
        ("sum", 5, "double", "?", None),
        ("scale", 6, "sint32", "", None),
        ("zero_count", 7, "fixed64", "", None),
        ("positive", 8, ".otlp.Buckets", "", None),
        ("negative", 9, ".otlp.Buckets", "", None),
        ("flags", 10, "uint32", "", None),
        ("exemplars", 11, ".otlp.Exemplar", "*", None),
        ("min", 12, "double", "?", None),
        ("max", 13, "double", "?", None),
        ("zero_threshold", 14, "double", "", None),
    ],
    "Buckets": [
        ("offset", 1, "sint32", "", None),
        ("bucket_counts", 2, "uint64", "*", None),
    ],
    "SummaryDataPoint": [
        ("attributes", 7, ".otlp.KeyValue", "*", None),
        ("start_time_unix_nano", 2, "fixed64", "", None),
        ("time_unix_nano", 3, "fixed64", "", None),
        ("count", 4, "fixed64", "", None),
        ("sum", 5, "double", "?", None),
        ("quantile_values", 6, ".otlp.ValueAtQuantile", "*", None),
        ("flags", 8, "uint32", "", None),
    ],
    "ValueAtQuantile": [
        ("quantile", 1, "double", "", None),
        ("value", 2, "double", "", None),
    ],
    "Exemplar": [
        ("filtered_attributes", 7, ".otlp.KeyValue", "*", None),
        ("time_unix_nano", 2, "fixed64", "", None),
        ("as_double", 3, "double", "", "value"),
        ("as_int", 6, "sfixed64", "", "value"),
        ("span_id", 4, "bytes", "", None),
        ("trace_id", 5, "bytes", "", None),
    ],
    # logs
    "ExportLogsServiceRequest": [
        ("resource_logs", 1, ".otlp.ResourceLogs", "*", None),
    ],
    "ResourceLogs": [
        ("resource", 1, ".otlp.Resource", "", None),
        ("scope_logs", 2, ".otlp.ScopeLogs", "*", None),
        ("schema_url", 3, "string", "", None),
    ],
    "ScopeLogs": [
        ("scope", 1, ".otlp.InstrumentationScope", "", None),
        ("log_records", 2, ".otlp.LogRecord", "*", None),
        ("schema_url", 3, "string", "", None),
    ],
    "LogRecord": [
        ("time_unix_nano", 1, "fixed64", "", None),
        ("observed_time_unix_nano", 11, "fixed64", "", None),
        ("severity_number", 2, "int32enum", "", None),
        ("severity_text", 3, "string", "", None),
        ("body", 5, ".otlp.AnyValue", "", None),
        ("attributes", 6, ".otlp.KeyValue", "*", None),
        ("dropped_attributes_count", 7, "uint32", "", None),
        ("flags", 8, "fixed32", "", None),
        ("trace_id", 9, "bytes", "", None),
        ("span_id", 10, "bytes", "", None),
        ("event_name", 12, "string", "", None),
    ],
}

_lock = threading.Lock()
_classes: dict[str, type] | None = None


def _file_descriptor() -> descriptor_pb2.FileDescriptorProto:
    fd = descriptor_pb2.FileDescriptorProto(
        name="tollgate_otlp_v1.proto", package="otlp", syntax="proto3"
    )
    # Enums are open in proto3; a plain int32 reads the same wire varint and
    # keeps unknown enum values, so OTLP enums are declared as int32 here.
    for msg_name, fields in OTLP_MESSAGES.items():
        msg = fd.message_type.add(name=msg_name)
        oneofs: dict[str, int] = {}
        synthetic: list[tuple[object, str]] = []
        for fname, number, ftype, label, oneof in fields:
            f = msg.field.add(name=fname, number=number, json_name=fname)
            if ftype.startswith("."):
                f.type = _F.TYPE_MESSAGE
                f.type_name = ftype
            elif ftype == "int32enum":
                f.type = _F.TYPE_INT32
            else:
                f.type = _T[ftype]
            f.label = _F.LABEL_REPEATED if label == "*" else _F.LABEL_OPTIONAL
            if oneof is not None:
                if oneof not in oneofs:
                    oneofs[oneof] = len(msg.oneof_decl)
                    msg.oneof_decl.add(name=oneof)
                f.oneof_index = oneofs[oneof]
            if label == "?":
                f.proto3_optional = True
                synthetic.append((f, "_" + fname))
        # Synthetic oneofs of proto3 optional fields must come after real ones.
        for f, oname in synthetic:
            f.oneof_index = len(msg.oneof_decl)
            msg.oneof_decl.add(name=oname)
    return fd


def classes() -> dict[str, type]:
    """Message classes by OTLP message name, built once per process."""
    global _classes
    if _classes is None:
        with _lock:
            if _classes is None:
                pool = descriptor_pool.DescriptorPool()
                fdesc = pool.Add(_file_descriptor())
                _classes = {
                    name: message_factory.GetMessageClass(
                        pool.FindMessageTypeByName("otlp." + name)
                    )
                    for name in OTLP_MESSAGES
                }
                del fdesc
    return _classes


def request_class(signal: str) -> type:
    """The export request message class of a routable signal."""
    if signal == "metrics":
        return classes()["ExportMetricsServiceRequest"]
    if signal == "logs":
        return classes()["ExportLogsServiceRequest"]
    raise ValueError(f"no OTLP export request for signal {signal!r}")
