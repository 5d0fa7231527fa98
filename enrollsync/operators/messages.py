"""Build outbox messages (creates, updates, retries, links and options) and group them into batch requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    pmod,
    regexp_replace,
    row_number,
    size,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from enrollsync.functions.json_text import compact_json
from enrollsync.model import COURSES, INSTANCES, OBJECT_TYPES, CrmNames, Entity
from enrollsync.operators.links import LINK_KINDS

MESSAGE_COLUMNS = ["object_type", "action", "record_key", "payload"]

# Messages with the same route can share a batch request.
ROUTE_COLUMNS = ["object_type", "action"]

# The CRM objects that have a template property.
TEMPLATE_OBJECTS = (COURSES.object_type, INSTANCES.object_type)


def to_records(staged: DataFrame, entity: Entity) -> DataFrame:
    """Convert staged rows to ``object_type``, ``record_key``, the key columns and JSON-encoded ``properties``."""
    return staged.select(
        *entity.record_columns(),
        *entity.keys,
        compact_json(*entity.properties).alias("properties"),
    )


def with_crm_id(rows: DataFrame, histories: DataFrame, entity: Entity) -> DataFrame:
    """Add each record's ``crm_id``, which is null if its history row is missing or has no id."""
    return _join_history(rows, histories, entity, "left")


def join_fact_column(
    records: DataFrame, facts: DataFrame, entity: Entity, column_name: str
) -> DataFrame:
    """Left join one column of ``facts`` onto the entity's ``records``; unmatched records get null.

    The join key is always ``record_key`` alone, so the records are shuffled once however many facts are joined.
    """
    entity_facts = facts.filter(col("object_type") == entity.object_type).select(
        "record_key", column_name
    )
    return records.join(entity_facts, "record_key", "left").select(
        *records.columns, column_name
    )


def to_create(staged: DataFrame, histories: DataFrame, entity: Entity) -> DataFrame:
    """Return the staged rows that have no CRM id."""
    return _join_history(
        _move_keys_first(staged, entity),
        histories.filter("crm_id IS NOT NULL"),
        entity,
        "left_anti",
    )


def to_update(staged: DataFrame, histories: DataFrame, entity: Entity) -> DataFrame:
    """Return the staged rows that have a history row, adding the entity's id column, which may be null."""
    matched = _join_history(
        _move_keys_first(staged, entity), histories, entity, "inner"
    )
    return matched.withColumnRenamed("crm_id", entity.id_column)


def _join_history(
    rows: DataFrame, histories: DataFrame, entity: Entity, how: str
) -> DataFrame:
    """Join on the record key alone. Saved histories are bucketed by it, so only ``rows`` are shuffled."""
    crm_ids = histories.filter(col("object_type") == entity.object_type).selectExpr(
        "record_key AS history_key", "crm_id"
    )
    keyed = rows.withColumn("history_key", concat_ws(":", *entity.keys))
    return keyed.join(crm_ids, "history_key", how).drop("history_key")


def _move_keys_first(rows: DataFrame, entity: Entity) -> DataFrame:
    return rows.select(
        *entity.keys, *(name for name in rows.columns if name not in entity.keys)
    )


def with_action(records: DataFrame) -> DataFrame:
    """Set ``action`` to 'update' for records with a ``crm_id`` and 'create' otherwise. Values are not compared."""
    return records.withColumn("action", expr("if(crm_id IS NULL, 'create', 'update')"))


def with_retries(actions: DataFrame) -> DataFrame:
    """Add a retry row for each create that has an ``existing_id``, and use that id as every retry's ``crm_id``."""
    exploded_action = expr(
        "explode(if(action = 'create' AND existing_id IS NOT NULL, array(action, 'retry'), array(action)))"
    )
    target_id = expr("if(action = 'retry', existing_id, crm_id)")
    return (
        actions.withColumn("action", exploded_action)
        .withColumn("crm_id", target_id)
        .drop("existing_id")
    )


def with_payload(actions: DataFrame) -> DataFrame:
    """Wrap ``properties`` as ``{"id":7,"properties":{...}}``. The id is omitted if ``crm_id`` is null, as for a create."""
    payload = expr(
        """concat_ws('', '{', '"id":' || crm_id || ',', '"properties":', properties, '}')"""
    )
    return actions.withColumn("payload", payload).drop("properties")


def build_create_payload(properties: Column) -> Column:
    return concat(lit('{"properties":'), properties, lit("}"))


def add_id_to_payload(create_payload: Column, crm_id: Column) -> Column:
    """Convert a create payload to an update payload for ``crm_id``, or return it unchanged if the id is null."""
    return coalesce(
        concat(lit('{"id":'), crm_id, lit(","), substr(create_payload, lit(2))),
        create_payload,
    )


def creates_to_retries(creates: DataFrame) -> DataFrame:
    """Convert serialized creates to retries that update by ``crm_id``, keeping the properties originally sent."""
    payload = add_id_to_payload(col("payload"), col("crm_id"))
    return creates.withColumns({"action": lit("retry"), "payload": payload})


def record_messages(records: DataFrame) -> DataFrame:
    """Build create and update messages from records with ``properties`` and ``crm_id`` columns."""
    return with_payload(with_action(records))


def build_link_messages(edges: DataFrame) -> DataFrame:
    """Build a link message for each instance edge."""
    return edges.select("*", *INSTANCES.record_columns(), _build_link_payload())


def query_result_to_links(
    result: DataFrame, edge_type: str, from_object: str, to_object: str
) -> DataFrame:
    """Convert a query result to links from its first id column to its second, skipping rows where either is null."""
    if len(result.columns) < 2:
        raise ValueError(
            f"a link needs two id columns; the result has {result.columns}"
        )
    positional = result.toDF(
        *(f"column_{index}" for index in range(len(result.columns)))
    )
    link_metadata = {
        "edge_type": edge_type,
        "from_object": from_object,
        "to_object": to_object,
    }
    id_pairs = positional.selectExpr(
        "bigint(column_0) AS from_id", "bigint(column_1) AS to_id"
    ).dropna()
    links = id_pairs.select(
        *(lit(value).alias(name) for name, value in link_metadata.items()), "*"
    )
    return links.select("*", _build_link_payload())


def _build_link_payload() -> Column:
    """Build the JSON payload of a link. Unlike record ids, link ids are serialized as strings."""
    return compact_json(
        expr("named_struct('id', string(from_id))").alias("from"),
        expr("named_struct('id', string(to_id))").alias("to"),
        col("edge_type").alias("type"),
    ).alias("payload")


def build_option_messages(new_templates: DataFrame) -> DataFrame:
    """Build one message per new template and CRM object that has a template property."""
    return new_templates.select(
        explode(lit(list(TEMPLATE_OBJECTS))).alias("object_type"),
        lit("add_option").alias("action"),
        col("value").alias("record_key"),
        "label",
        "added_ord",
        compact_json("label", "value").alias("payload"),
    )


def diff_properties(before: DataFrame, after: DataFrame, entity: Entity) -> DataFrame:
    """Return the count and JSON (``properties``) of changed properties for records in both inputs that differ."""
    property_names = [name for name in entity.properties if name not in entity.keys]
    joined = after.join(
        before.select(*entity.keys, struct(*property_names).alias("sent")),
        list(entity.keys),
    )
    changed_fields = [
        when(expr(f"NOT {name} <=> sent.{name}"), _json_field(name))
        for name in property_names
    ]
    changed_records = joined.filter(f"struct({', '.join(property_names)}) != sent")
    return changed_records.select(
        *entity.keys, array_compact(array(*changed_fields)).alias("fields")
    ).select(
        *entity.record_columns(),
        *entity.keys,
        size("fields").alias("changed_properties"),
        expr("'{' || array_join(fields, ',') || '}' AS properties"),
    )


def _json_field(name: str) -> Column:
    """Serialize a column as ``"name":value``, a single-field JSON object without its braces."""
    return regexp_replace(compact_json(name), r"\A\{|\}\z", "")


def assign_request_batches(
    messages: DataFrame, batch_size: int, requests_per_bucket: int = 50
) -> DataFrame:
    """Add ``request_no`` and ``position`` so that no request has more than ``batch_size`` messages.

    Numbering a whole route would sort it in a single task. Instead, its messages are hashed into buckets of about
    ``requests_per_bucket`` requests, and only the last request of a bucket can be partially filled. The
    assignment is deterministic.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    bucket_counts = messages.groupBy(ROUTE_COLUMNS).agg(
        ceil(count("*") / (batch_size * requests_per_bucket)).alias("buckets")
    )
    # Safe to broadcast: there is one row per route, a few dozen at most.
    with_bucket_counts = messages.join(broadcast(bucket_counts), ROUTE_COLUMNS)
    bucketed = with_bucket_counts.withColumn(
        "bucket", pmod(xxhash64("record_key"), "buckets")
    )
    row_index = (
        row_number().over(
            Window.partitionBy(*ROUTE_COLUMNS, "bucket").orderBy("record_key")
        )
        - 1
    )
    return bucketed.withColumn("place", row_index).selectExpr(
        *ROUTE_COLUMNS,
        "record_key",
        f"(place DIV {batch_size:d}) * buckets + bucket AS request_no",
        f"int(place % {batch_size:d}) AS position",
        "payload",
        "bucket",
    )


def group_into_requests(batched_messages: DataFrame) -> DataFrame:
    """Return one row per request, with its messages collected in order as ``inputs``."""
    inputs = sort_array(
        collect_list(struct("position", "record_key", "payload"))
    ).alias("inputs")
    # A request never spans buckets, so adding the bucket to the grouping key avoids a second shuffle.
    return (
        batched_messages.groupBy(*ROUTE_COLUMNS, "bucket", "request_no")
        .agg(inputs)
        .drop("bucket")
    )


def build_request_bodies(requests: DataFrame, crm: CrmNames) -> DataFrame:
    """Build each request's ``body``, ``{"inputs":[...]}``, and list its ``record_keys`` in the same order.

    ``to_object`` is the target CRM object. Link requests also get their source object as ``from_object``.
    """
    from_object_cases = (
        when(col("action") == kind.action, kind.ends(crm)["from_object"])
        for kind in LINK_KINDS
    )
    to_object_cases = (
        when(col("object_type") == name, crm.of(name)) for name in OBJECT_TYPES
    )
    return requests.select(
        *ROUTE_COLUMNS,
        "request_no",
        coalesce(*from_object_cases).alias("from_object"),
        coalesce(*to_object_cases).alias("to_object"),
        col("inputs.record_key").alias("record_keys"),
        expr("""'{"inputs":[' || array_join(inputs.payload, ',') || ']}' AS body"""),
    )


def query_result_to_messages(
    result: DataFrame, entity: Entity, id_column: str | None
) -> DataFrame:
    """Convert a query result to updates by ``id_column``, skipping null ids, or to creates if it is ``None``.

    The other columns become the properties, in order. The entity's key columns, if all present, form the record key.
    """
    if id_column is not None and id_column not in result.columns:
        raise ValueError(
            f"the result has no column {id_column!r}; it has {result.columns}"
        )
    properties = compact_json(
        *(_quoted_column(name) for name in result.columns if name != id_column)
    )
    crm_id = (lit(None) if id_column is None else _quoted_column(id_column)).cast(
        "bigint"
    )
    keys = [key for key in entity.keys if key in result.columns]
    records = result.select(
        lit(entity.object_type).alias("object_type"),
        (
            concat_ws(":", *keys)
            if len(keys) == len(entity.keys)
            else expr("string(NULL)")
        ).alias("record_key"),
        *keys,
        crm_id.alias("crm_id"),
        properties.alias("properties"),
    )
    return record_messages(
        records if id_column is None else records.filter("crm_id IS NOT NULL")
    )


def _quoted_column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or spaces."""
    return col("`" + name.replace("`", "``") + "`")
