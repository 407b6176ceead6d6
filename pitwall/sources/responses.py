"""Settling and decoding the landed API responses.

A *request* is identified by (endpoint, request_params); each fetch attempt is landed as
one row.  A request is settled by its final (largest) attempt:

* status 404: settled, no records;
* status 200 whose body is a complete JSON array: settled, one record per element;
* anything else (429, 5xx, a NULL, cut-off or non-array body): failed.

A response landed twice (same request and attempt, two response_ids) counts once.  The
decision is taken on an aggregate that carries no bodies, so only the bodies of final
attempts are read again to decode them; Spark broadcasts the small table of chosen ids
when its runtime size allows, so bodies need not be shuffled at all.

Records are parsed with every known field typed as text.  A number sent as a JSON
string and a number sent as a JSON number both arrive as their text and are converted
by one explicit conversion, so neither is silently lost; a string that holds no number
(the feed sometimes sends ``"None"``) becomes NULL, like JSON null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.schemas import ENDPOINT_EXTRA_FIELDS, ENDPOINT_FIELDS, FEED_FIELD_TYPES, PER_RACE_ENDPOINTS

REQUEST = ("endpoint", "request_params")


def body_is_array() -> Column:
    """True when the body parses completely as a JSON array."""
    return F.json_array_length(F.col("body")).isNotNull()


def request_outcomes(responses: DataFrame) -> DataFrame:
    """One row per request with its final attempt.

    Columns: endpoint, request_params, attempts (distinct attempt values),
    final_attempt, response_id (of the final attempt; the smallest when landed twice),
    final_status, last_fetched_at, request_year, request_session_key, body_ok,
    body_records (array length, NULL when not an array), settled (bool), reason
    (NULL when settled, else 'http_status' or 'malformed_body').
    """
    per_row = responses.select(
        *REQUEST, "attempt", "response_id", "status", "fetched_at", "request_year",
        "request_session_key", F.json_array_length("body").alias("records"))
    final = F.min(F.struct(
        (-F.col("attempt")).alias("neg_attempt"), "response_id", "status", "fetched_at",
        "request_year", "request_session_key", "records"))
    agg = per_row.groupBy(*REQUEST).agg(
        F.count_distinct("attempt").alias("attempts"), final.alias("f"))
    status = F.col("f.status")
    ok = F.col("f.records").isNotNull()
    settled = (status == 404) | ((status == 200) & ok)
    return agg.select(
        *REQUEST,
        "attempts",
        (-F.col("f.neg_attempt")).alias("final_attempt"),
        F.col("f.response_id").alias("response_id"),
        status.alias("final_status"),
        F.col("f.fetched_at").alias("last_fetched_at"),
        F.col("f.request_year").alias("request_year"),
        F.col("f.request_session_key").alias("request_session_key"),
        ok.alias("body_ok"),
        F.col("f.records").alias("body_records"),
        settled.alias("settled"),
        F.when(settled, F.lit(None).cast("string"))
        .when((status != 200) & (status != 404), F.lit("http_status"))
        .otherwise(F.lit("malformed_body")).alias("reason"),
    )


def response_validation(responses: DataFrame) -> DataFrame:
    """Every request whose final attempt is unusable: the ingestion quarantine."""
    return request_outcomes(responses).filter(~F.col("settled")).select(
        *REQUEST, "attempts", "final_status", "reason", "last_fetched_at")


def typed(text: Column, dtype: T.DataType) -> Column:
    """A record field's text as its declared type; text that is no such value is NULL."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.ArrayType):
        return F.from_json(text, dtype)
    value = text.try_cast(dtype)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        number = text.try_cast("decimal(38,10)")  # a whole number may be written as 12.0
        value = F.coalesce(value, F.when(number == F.floor(number), number).try_cast(dtype))
    return value


def record_struct(endpoint: str, extra: bool) -> T.StructType:
    fields = list(ENDPOINT_FIELDS[endpoint]) + (list(ENDPOINT_EXTRA_FIELDS.get(endpoint, [])) if extra else [])
    return T.StructType([T.StructField(name, T.StringType()) for name, _ in fields])


def usable_bodies(responses: DataFrame) -> DataFrame:
    """The final response of every request that was answered with records."""
    chosen = (request_outcomes(responses)
              .filter((F.col("final_status") == 200) & F.col("body_ok"))
              .select("response_id"))
    return responses.join(chosen, on="response_id", how="left_semi")


def _fields_with_shape(responses: DataFrame) -> DataFrame:
    """:func:`received_fields` without the number of records, with the SQL type that holds all values."""
    each = (usable_bodies(responses)
            .select("endpoint", F.explode(F.from_json("body", "array<string>")).alias("record"))
            .select("endpoint", F.from_json("record", "map<string,variant>").alias("record"))
            .select("endpoint", "record", F.explode(F.array_distinct(F.map_keys("record"))).alias("field"))
            .select("endpoint", "field", F.col("record")[F.col("field")].alias("value")))
    shape = F.schema_of_variant("value")
    kind = (F.when(F.col("value").isNull() | (shape == "VOID"), F.lit(None))
            .when(shape.startswith("OBJECT"), "object").when(shape.startswith("ARRAY"), "array")
            .when(shape == "BOOLEAN", "boolean").when(shape == "STRING", "string").otherwise("number"))
    return each.withColumn("kind", kind).groupBy("endpoint", "field").agg(
        F.count(F.lit(1)).alias("present"), F.count("kind").alias("non_null"),
        F.array_sort(F.collect_set("kind")).alias("value_types"), F.schema_of_variant_agg("value").alias("shape"))


def received_fields(responses: DataFrame) -> DataFrame:
    """Every key found in the records of settled requests, declared or not.

    One row per endpoint and key, compared exactly: the endpoint's records, those that have
    the key, those where it is not JSON null, and the JSON types of its values.
    """
    records = (request_outcomes(responses).filter((F.col("final_status") == 200) & F.col("body_ok"))
               .groupBy("endpoint").agg(F.sum("body_records").alias("records")))
    return _fields_with_shape(responses).join(records, "endpoint").select(
        "endpoint", "field", "records", "present", "non_null", "value_types")


def received_shapes(responses: DataFrame) -> dict[str, list[tuple[str, str]]]:
    """The keys received from each endpoint, in order, with the SQL type that holds all values of the key."""
    found: dict[str, list[tuple[str, str]]] = {}
    for endpoint, name, shape in _fields_with_shape(responses).select("endpoint", "field", "shape").orderBy("endpoint", "field").collect():
        found.setdefault(endpoint, []).append((name, shape))
    return found


def further_fields(received: dict[str, list[tuple[str, str]]], endpoint: str, known: dict[str, T.DataType]) -> list[tuple[str, T.DataType]]:
    """Keys of ``endpoint`` in :func:`received_shapes` that are not declared, with a column type for each.

    Types come from ``known``, then from the feed's documented fields, then from the values:
    objects, lists and mixed values are kept as their JSON text.
    """
    declared = {name for name, _ in ENDPOINT_FIELDS[endpoint]}

    def column_type(name: str, shape: str) -> T.DataType:
        if name in known or name in FEED_FIELD_TYPES:
            return known.get(name) or FEED_FIELD_TYPES[name]
        if shape.startswith(("DECIMAL", "DOUBLE", "FLOAT")):
            return T.DoubleType()
        return {"BIGINT": T.LongType(), "BOOLEAN": T.BooleanType()}.get(shape, T.StringType())

    return [(name, column_type(name, shape)) for name, shape in received.get(endpoint, []) if name not in declared]


def column_names(fields: list[str]) -> list[str]:
    """A column name for every key; one that differs from an earlier one only in case gets ``_`` appended."""
    names: list[str] = []
    for name in fields:
        while name.lower() in {taken.lower() for taken in names}:
            name += "_"
        names.append(name)
    return names


def decode_records(responses: DataFrame, endpoint: str, extra: bool = False, keep_request: bool = False,
                   further: Sequence[tuple[str, T.DataType]] = ()) -> DataFrame:
    """The records of every settled request of ``endpoint``, one row per array element.

    Known fields are cast to their declared types (NULL when the key is missing);
    meetings take ``year`` from the season requested.  With ``extra``, optional fields
    (see :data:`pitwall.schemas.ENDPOINT_EXTRA_FIELDS`) follow, then those of ``further``
    (see :func:`further_fields`).  With ``keep_request``
    the request's ``request_session_key`` is kept as the first column.
    """
    bodies = usable_bodies(responses.filter(F.col("endpoint") == endpoint))
    # A map tells keys apart that differ only in case; a struct is cheaper where all fields are declared.
    record = T.MapType(T.StringType(), T.StringType()) if further else record_struct(endpoint, extra)
    records = bodies.select(
        "request_year", "request_session_key",
        F.explode(F.from_json("body", T.ArrayType(record))).alias("r"))
    fields = list(ENDPOINT_FIELDS[endpoint]) + (list(ENDPOINT_EXTRA_FIELDS.get(endpoint, [])) if extra else [])
    fields += [field for field in further if field[0] not in dict(fields)]
    cols = []
    for (name, dtype), column in zip(fields, column_names([name for name, _ in fields])):
        value = typed(F.col("r")[name], dtype)
        if endpoint == "meetings" and name == "year":
            value = F.col("request_year").cast(dtype)
        cols.append(value.alias(column))
    if keep_request:
        cols.insert(0, F.col("request_session_key"))
    return records.select(*cols)


def planned_requests(responses: DataFrame, race_keys: DataFrame) -> DataFrame:
    """Every request landed so far plus the per-race requests of ``race_keys``."""
    landed = responses.select(*REQUEST)
    per_race = race_keys.select(
        F.explode(F.array(*[F.lit(e) for e in PER_RACE_ENDPOINTS])).alias("endpoint"),
        F.concat(F.lit("session_key="), F.col("session_key").cast("string")).alias("request_params"))
    return landed.unionByName(per_race).distinct()


def pending_requests(responses: DataFrame, race_keys: DataFrame) -> DataFrame:
    """Planned requests that are not settled: what a restarted ingestion must fetch.

    attempts = distinct attempts landed (0 if never fetched); last_status = status of
    the final attempt (NULL if never fetched).
    """
    outcomes = request_outcomes(responses).select(*REQUEST, "attempts", "final_status", "settled")
    planned = planned_requests(responses, race_keys)
    joined = planned.join(outcomes, on=list(REQUEST), how="left")
    return joined.filter(F.coalesce(~F.col("settled"), F.lit(True))).select(
        *REQUEST,
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.col("final_status").alias("last_status"),
    )
