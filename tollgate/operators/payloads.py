"""OTLP payload jobs: decode, count, flatten and encode.

Decoding runs in ``mapInArrow`` (Arrow batches to the protobuf runtime on the
executors); everything after decoding (counting, flattening, grouping) is
plain Spark expressions over the typed nested tables.  The ledger uses the
count-only decoder, which emits narrow rows, so payload bytes never cross a
shuffle on the admission path.
"""

from __future__ import annotations

import gc

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tollgate.functions import otlp_codec

COUNT_FIELDS = T.StructType(
    [
        T.StructField("n_events", T.LongType(), True),
        T.StructField("n_gauge", T.LongType(), True),
        T.StructField("n_sum", T.LongType(), True),
        T.StructField("n_histogram", T.LongType(), True),
        T.StructField("n_exp_histogram", T.LongType(), True),
        T.StructField("n_summary", T.LongType(), True),
        T.StructField("n_resources", T.IntegerType(), True),
        T.StructField("n_scopes", T.IntegerType(), True),
        T.StructField("decode_error", T.StringType(), True),
    ]
)

METRICS_NESTED = T.StructType(
    [
        T.StructField(
            "resource_metrics",
            T.ArrayType(otlp_codec.spark_type("ResourceMetrics"), containsNull=False),
            True,
        )
    ]
)
LOGS_NESTED = T.StructType(
    [
        T.StructField(
            "resource_logs",
            T.ArrayType(otlp_codec.spark_type("ResourceLogs"), containsNull=False),
            True,
        )
    ]
)


def _error_text(exc: Exception) -> str:
    text = str(exc) or type(exc).__name__
    return f"{type(exc).__name__}: {text}"


def _count_one(signal, payload):
    """Count tuple for one routable payload, matching COUNT_FIELDS."""
    try:
        msg = otlp_codec.parse(signal, payload)
    except Exception as exc:  # any parse failure quarantines the row
        return (None,) * 8 + (_error_text(exc),)
    if signal == "metrics":
        n, g, s, h, e, q = otlp_codec.count_metrics(msg)
        return (n, g, s, h, e, q, len(msg.resource_metrics),
                sum(len(rm.scope_metrics) for rm in msg.resource_metrics), None)
    n, n_res, n_scopes = otlp_codec.count_logs(msg)
    return (n, None, None, None, None, None, n_res, n_scopes, None)


def with_event_counts(df: DataFrame, decode: Column, keep_payload: bool = False) -> DataFrame:
    """Adds COUNT_FIELDS to every row and drops ``payload`` unless asked to keep it.

    Rows where ``decode`` is false get NULL counts and no error.  All other
    columns pass through unchanged, so callers keep their narrow columns.
    """
    keep = [c for c in df.columns if keep_payload or c != "payload"]
    src = df.withColumn("_decode", F.coalesce(decode, F.lit(False)))
    if not keep_payload:
        src = src.withColumn("payload", F.when(F.col("_decode"), F.col("payload")))
    out_schema = T.StructType([src.schema[c] for c in keep] + COUNT_FIELDS.fields)
    arrow_out = to_arrow_schema(out_schema)
    n_keep = len(keep)

    def count_batches(batches):
        for b in otlp_codec.in_parts(batches):
            sig = b.column("signal").to_pylist()
            pay = b.column("payload").to_pylist()
            dec = b.column("_decode").to_pylist()
            cols = [[] for _ in COUNT_FIELDS.fields]
            for s, p, d in zip(sig, pay, dec):
                vals = _count_one(s, p) if d else (None,) * 9
                for i, v in enumerate(vals):
                    cols[i].append(v)
            arrays = [b.column(name) for name in keep]
            arrays += [
                pa.array(c, type=arrow_out.field(n_keep + i).type) for i, c in enumerate(cols)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_out)

    return src.mapInArrow(count_batches, out_schema)


def _decode_nested(df: DataFrame, signal: str) -> DataFrame:
    nested = METRICS_NESTED if signal == "metrics" else LOGS_NESTED
    top = nested.fields[0].name
    keep = [c for c in df.columns if c != "payload"]
    out_schema = T.StructType(
        [df.schema[c] for c in keep]
        + [nested.fields[0], T.StructField("decode_error", T.StringType(), True)]
    )
    arrow_out = to_arrow_schema(out_schema)
    part_msg = "ResourceMetrics" if signal == "metrics" else "ResourceLogs"

    def decode_batches(batches):
        for b in otlp_codec.in_parts(batches):
            values, errors = [], []
            # The nested values hold no reference cycles; pausing the cycle
            # collector while a batch is built saves its repeated full scans.
            gc.disable()
            try:
                for p in b.column("payload").to_pylist():
                    try:
                        msg = otlp_codec.parse(signal, p)
                        values.append([otlp_codec.to_value(x, part_msg) for x in getattr(msg, top)])
                        errors.append(None)
                    except Exception as exc:
                        values.append(None)
                        errors.append(_error_text(exc))
            finally:
                gc.enable()
            arrays = [b.column(name) for name in keep]
            arrays.append(pa.array(values, type=arrow_out.field(len(keep)).type))
            arrays.append(pa.array(errors, type=pa.string()))
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_out)

    return df.mapInArrow(decode_batches, out_schema)


def decode_metrics(requests: DataFrame) -> DataFrame:
    """Metrics payloads as a typed nested table (``resource_metrics``) + decode_error."""
    return _decode_nested(requests, "metrics")


def decode_logs(requests: DataFrame) -> DataFrame:
    """Logs payloads as a typed nested table (``resource_logs``) + decode_error."""
    return _decode_nested(requests, "logs")


def _size(col: Column) -> Column:
    return F.coalesce(F.size(col), F.lit(0)).cast("long")


def _points(metric: Column, kind: str) -> Column:
    return _size(metric[kind]["data_points"])


def count_datapoints(decoded: DataFrame) -> DataFrame:
    """Datapoints per decodable metrics request, in total and per kind.

    Nested ``aggregate`` over resources, scopes and metrics; no shuffle.
    """
    def per_kind(kind: str) -> Column:
        return F.aggregate(
            F.coalesce(F.col("resource_metrics"), F.array()),
            F.lit(0).cast("long"),
            lambda acc, rm: acc
            + F.aggregate(
                F.coalesce(rm["scope_metrics"], F.array()),
                F.lit(0).cast("long"),
                lambda a2, sm: a2
                + F.aggregate(
                    F.coalesce(sm["metrics"], F.array()),
                    F.lit(0).cast("long"),
                    lambda a3, m: a3 + _points(m, kind),
                ),
            ),
        )

    kinds = dict(zip(
        ("n_gauge", "n_sum", "n_histogram", "n_exp_histogram", "n_summary"),
        otlp_codec.METRIC_KINDS,
    ))
    out = decoded.where(F.col("decode_error").isNull()).select(
        "request_id", *[per_kind(k).alias(name) for name, k in kinds.items()]
    )
    total = sum((F.col(name) for name in kinds), F.lit(0).cast("long"))
    return out.select("request_id", total.alias("n_events"), *kinds)


def count_log_records(decoded: DataFrame) -> DataFrame:
    """Log records, resources and scopes per decodable logs request."""
    rl = F.coalesce(F.col("resource_logs"), F.array())
    return decoded.where(F.col("decode_error").isNull()).select(
        "request_id",
        F.aggregate(
            rl,
            F.lit(0).cast("long"),
            lambda acc, r: acc
            + F.aggregate(
                F.coalesce(r["scope_logs"], F.array()),
                F.lit(0).cast("long"),
                lambda a2, s: a2 + _size(s["log_records"]),
            ),
        ).alias("n_events"),
        F.size(rl).cast("int").alias("n_resources"),
        F.aggregate(rl, F.lit(0), lambda acc, r: acc + F.coalesce(F.size(r["scope_logs"]), F.lit(0)))
        .cast("int")
        .alias("n_scopes"),
    )


def service_name(resource: Column) -> Column:
    """String value of the first service.name resource attribute, else NULL."""
    attrs = F.coalesce(resource["attributes"], F.array())
    hit = F.try_element_at(F.filter(attrs, lambda kv: kv["key"] == F.lit("service.name")), F.lit(1))
    return hit["value"]["string_value"]


def _positions(df: DataFrame, array_col: str, idx: str, item: str, *keep: str) -> DataFrame:
    return df.select(*keep, F.posexplode(F.coalesce(F.col(array_col), F.array())).alias(idx, item))


DELTA_TEMPORALITY = 1  # OTLP's AGGREGATION_TEMPORALITY_DELTA


def flatten_datapoints(decoded: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per datapoint with its resource, scope and metric, over all kinds."""
    base = ("request_id",) + tuple(extra)
    ok = decoded.where(F.col("decode_error").isNull())
    r = ok.select(*base, F.posexplode(F.coalesce("resource_metrics", F.array())).alias("resource_idx", "rm"))
    r = r.select(*base, "resource_idx", service_name(F.col("rm")["resource"]).alias("service_name"),
                 F.col("rm")["resource"]["attributes"].alias("resource_attributes"),
                 F.posexplode(F.coalesce(F.col("rm")["scope_metrics"], F.array())).alias("scope_idx", "sm"))
    keep = (*base, "resource_idx", "service_name", "resource_attributes", "scope_idx")
    m = r.select(*keep, F.col("sm")["scope"]["name"].alias("scope_name"),
                 F.col("sm")["scope"]["version"].alias("scope_version"),
                 F.posexplode(F.coalesce(F.col("sm")["metrics"], F.array())).alias("metric_idx", "m"))

    def pts(kind: str, value, count) -> Column:
        return F.transform(
            F.coalesce(F.col("m")[kind]["data_points"], F.array()),
            lambda p: F.struct(
                F.lit(kind).alias("kind"),
                F.coalesce(p["start_time_unix_nano"], F.lit(0)).cast("long").alias("start_time_unix_nano"),
                F.coalesce(p["time_unix_nano"], F.lit(0)).cast("long").alias("time_unix_nano"),
                value(p).cast("double").alias("value"),
                (count(p) if count is not None else F.lit(None)).cast("long").alias("count"),
                p["attributes"].alias("attributes"),
            ),
        )

    def number_value(p):
        return F.coalesce(p["as_double"], p["as_int"].cast("double"))

    def sum_value(p):
        return p["sum"]

    def point_count(p):
        return F.coalesce(p["count"], F.lit(0))

    all_points = F.concat(
        pts("gauge", number_value, None),
        pts("sum", number_value, None),
        pts("histogram", sum_value, point_count),
        pts("exponential_histogram", sum_value, point_count),
        pts("summary", sum_value, point_count),
    )
    delta = F.coalesce(*[
        F.col("m")[kind]["aggregation_temporality"] for kind in ("sum", "histogram", "exponential_histogram")
    ]) == F.lit(DELTA_TEMPORALITY)
    p = m.select(
        *keep, "scope_name", "scope_version", "metric_idx",
        F.coalesce(delta, F.lit(False)).alias("is_delta"),
        F.coalesce(F.col("m")["name"], F.lit("")).alias("metric_name"),
        F.coalesce(F.col("m")["unit"], F.lit("")).alias("unit"),
        F.posexplode(all_points).alias("point_idx", "p"),
    )
    return p.select(
        *base,
        F.col("resource_idx").cast("int"), F.col("scope_idx").cast("int"),
        F.col("metric_idx").cast("int"), F.col("point_idx").cast("int"),
        "service_name", "scope_name", "metric_name", "unit",
        F.col("p")["kind"].alias("kind"),
        F.col("p")["start_time_unix_nano"].alias("start_time_unix_nano"),
        F.col("p")["time_unix_nano"].alias("time_unix_nano"),
        F.col("p")["value"].alias("value"),
        F.col("p")["count"].alias("count"),
        F.col("p")["attributes"].alias("attributes"),
        "resource_attributes", "scope_version", "is_delta",
    )


def flatten_log_records(decoded: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per log record with its resource and scope."""
    base = ("request_id",) + tuple(extra)
    ok = decoded.where(F.col("decode_error").isNull())
    r = ok.select(*base, F.posexplode(F.coalesce("resource_logs", F.array())).alias("resource_idx", "rl"))
    r = r.select(*base, "resource_idx", service_name(F.col("rl")["resource"]).alias("service_name"),
                 F.posexplode(F.coalesce(F.col("rl")["scope_logs"], F.array())).alias("scope_idx", "sl"))
    keep = (*base, "resource_idx", "service_name", "scope_idx")
    rec = r.select(*keep, F.coalesce(F.col("sl")["scope"]["name"], F.lit("")).alias("scope_name"),
                   F.posexplode(F.coalesce(F.col("sl")["log_records"], F.array())).alias("record_idx", "lr"))
    lr = F.col("lr")
    return rec.select(
        *base,
        F.col("resource_idx").cast("int"), F.col("scope_idx").cast("int"),
        F.col("record_idx").cast("int"), "service_name", "scope_name",
        F.coalesce(lr["time_unix_nano"], F.lit(0)).cast("long").alias("time_unix_nano"),
        F.coalesce(lr["observed_time_unix_nano"], F.lit(0)).cast("long").alias("observed_time_unix_nano"),
        F.coalesce(lr["severity_number"], F.lit(0)).cast("int").alias("severity_number"),
        F.coalesce(lr["severity_text"], F.lit("")).alias("severity_text"),
        lr["body"]["string_value"].alias("body"),
        F.coalesce(F.lower(F.hex(lr["trace_id"])), F.lit("")).alias("trace_id"),
        F.coalesce(F.lower(F.hex(lr["span_id"])), F.lit("")).alias("span_id"),
        lr["attributes"].alias("attributes"),
    )


def encode_payloads(decoded: DataFrame, signal: str) -> DataFrame:
    """Serialize a decoded nested table back to OTLP bytes (column ``payload``).

    The inverse of ``decode_metrics``/``decode_logs``: decoding the output
    gives the same nested rows.  Unknown fields of the original are not kept.
    """
    nested = METRICS_NESTED if signal == "metrics" else LOGS_NESTED
    top = nested.fields[0].name
    part_msg = "ResourceMetrics" if signal == "metrics" else "ResourceLogs"
    keep = [c for c in decoded.columns if c not in (top, "decode_error")]
    src = decoded.where(F.col("decode_error").isNull())
    out_schema = T.StructType([src.schema[c] for c in keep] + [T.StructField("payload", T.BinaryType(), True)])
    arrow_out = to_arrow_schema(out_schema)

    def encode_batches(batches):
        from tollgate.functions.otlp_schema import request_class

        cls = request_class(signal)
        for b in batches:
            payloads = []
            # One request at a time: as Python values a whole batch takes many times its room.
            for parts in b.column(top):
                msg = cls()
                rep = getattr(msg, top)
                for part in parts.as_py() or []:
                    otlp_codec.from_value(part, part_msg, rep.add())
                payloads.append(msg.SerializeToString(deterministic=True))
            arrays = [b.column(name) for name in keep] + [pa.array(payloads, type=pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_out)

    return src.mapInArrow(encode_batches, out_schema)
