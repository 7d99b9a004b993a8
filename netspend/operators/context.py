"""Context around incidents: resource-id parts, configuration, audit, cost and
flow lookups, and the rendered text an analyst (or a model) reads.

The per-incident lookups of a one-at-a-time service become joins over all
incidents at once.

*Latest k at or before t* (configuration and audit) is an as-of join in two
steps, so that no task holds all items of one resource. Items are split by
resource and day: each day's latest k are carried forward to later days, and
only on days with incidents are all items of the day sorted, together with these.
Work is linear in items plus k per incident.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from netspend.functions.parsing import SECONDS_PER_DAY, exact_sum, parse_number, usage_date, utc_date
from netspend.operators.joins import broadcast_if_small


# Functions of this module run inside Python workers; pickling them by value
# means executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_resource_parts(incidents: DataFrame) -> DataFrame:
    """Add bucket_name, resource_name, resource_type and lookup_name.

    bucket name: text after the last ``:::``; resource name: after the last
    ``/``; type: seventh ``/`` segment when present; lookup name: the bucket
    for bucket ARNs, else the resource name.
    """
    rid = F.col("resource_id")
    parts = F.split(rid, "/")
    return (incidents
            .withColumn("bucket_name", F.substring_index(rid, ":::", -1))
            .withColumn("resource_name", F.substring_index(rid, "/", -1))
            .withColumn("resource_type", F.when(F.size(parts) >= 7, F.get(parts, 6)))
            .withColumn("lookup_name", F.when(rid.contains(":::"), F.col("bucket_name"))
                        .otherwise(F.col("resource_name"))))


def incident_cases(incidents: DataFrame, gap_seconds: int = 86400) -> DataFrame:
    """One case for incidents on a resource that follow each other within ``gap_seconds``.

    Incidents in the same period of that length always belong together, so each
    period is summed up first, and only these sums are put in order: a
    resource with very many incidents has one row for each period. Incidents without
    resource or time are cases by themselves.
    """
    rows = with_resource_parts(incidents).select(
        "lookup_name", F.col("event_time").alias("first_seen"), "anomaly_id", "cost_impact")
    placed = F.col("lookup_name").isNotNull() & F.col("first_seen").isNotNull()
    period = F.floor(F.unix_micros("first_seen") / F.lit(gap_seconds * 1_000_000))

    def merged(df: DataFrame, *keys: Column | str) -> DataFrame:
        return df.groupBy("lookup_name", *keys).agg(
            F.min(F.struct("first_seen", "case_id")).alias("first"), F.max("last_seen").alias("last_seen"),
            F.sum("incidents").alias("incidents"), F.max("max_cost_impact").alias("max_cost_impact")).select(
            "first.case_id", "lookup_name", "first.first_seen", "last_seen", "incidents", "max_cost_impact")

    single = rows.select(F.col("anomaly_id").alias("case_id"), "lookup_name", "first_seen", F.col("first_seen").alias("last_seen"),
                         F.lit(1).cast("long").alias("incidents"), F.col("cost_impact").alias("max_cost_impact"))
    in_order = Window.partitionBy("lookup_name").orderBy("first_seen")
    opens = F.coalesce(F.unix_micros("first_seen") - F.unix_micros(F.lag("last_seen").over(in_order))
                       > gap_seconds * 1_000_000, F.lit(True))
    periods = merged(single.where(placed), period).withColumn("opens", opens.cast("int"))
    cases = merged(periods.withColumn("number", F.sum("opens").over(in_order)), "number")
    return cases.unionByName(single.where(~placed))


def _latest_before(incidents: DataFrame, items: DataFrame, item_key: str, item_time: str,
                   item_id: str, item_cols: list[str], k: int, lookback_seconds: int | None = None) -> DataFrame:
    """For each incident with a lookup name and time: up to ``k`` items of the
    same key at or before the incident time, newest first (ties: higher id
    first), as (anomaly_id, event_time, rank, item columns). With
    ``lookback_seconds``, items of earlier days than it reaches are not read."""
    probes = (with_resource_parts(incidents)
              .filter(F.col("lookup_name").isNotNull() & F.col("event_time").isNotNull())
              .select("anomaly_id", F.col("lookup_name").alias("_key"), F.col("event_time").alias("_t"),
                      utc_date("event_time").alias("_day")))
    if lookback_seconds is None:
        wanted = probes.select("_key")
    else:
        first = F.date_sub("_day", -(-lookback_seconds // SECONDS_PER_DAY))
        wanted = probes.select("_key", F.explode(F.sequence(first, "_day")).alias("_day"))
    item = F.struct(*[F.col(c) for c in item_cols])
    dated = items.select(F.col(item_key).alias("_key"), utc_date(item_time).alias("_day"), F.col(item_time).alias("_t"),
                         F.col(item_id).alias("_id"), item.alias("_item"))
    dated = dated.join(broadcast_if_small(wanted.distinct()), wanted.columns, "left_semi")
    asked_days = probes.select("_key", "_day").distinct()
    before = _latest_of_earlier_days(dated, asked_days, k)
    same_day = _latest_of_same_day(dated.join(broadcast_if_small(asked_days), ["_key", "_day"], "left_semi"), probes, k)
    latest = F.slice(F.concat(F.sort_array("_latest", asc=False), F.coalesce("_before", F.array())), 1, k)
    found = (same_day.join(before, ["_key", "_day"], "left")
             .select("anomaly_id", F.col("_t").alias("event_time"), F.posexplode(latest).alias("_place", "_hit")))
    return found.select("anomaly_id", "event_time", (F.col("_place") + 1).alias("rank"),
                        *[F.col("_hit._item")[c].alias(c) for c in item_cols])


def _latest_of_earlier_days(dated: DataFrame, asked_days: DataFrame, k: int) -> DataFrame:
    """For each of ``asked_days``, the latest ``k`` items of its key on earlier days (``_before``).

    Each day is cut to its latest ``k`` items first, within each task before the
    shuffle. They are carried forward over the last ``k`` days that have items.
    """
    newest = Window.partitionBy("_key", "_day").orderBy(F.desc("_t"), F.desc("_id"))
    days = (dated.withColumn("_r", F.row_number().over(newest)).filter(F.col("_r") <= k)
            .groupBy("_key", "_day").agg(F.collect_list(F.struct("_t", "_id", "_item")).alias("_items")))
    days = days.join(asked_days.withColumn("_asked", F.lit(True)), ["_key", "_day"], "full_outer")
    so_far = Window.partitionBy("_key").orderBy("_day")
    last_days = Window.partitionBy("_key").orderBy("_n").rangeBetween(-k, 0)
    days = (days.withColumn("_n", F.count("_items").over(so_far))
            .withColumn("_days", F.collect_list(F.when(F.col("_items").isNotNull(), F.struct("_day", "_items"))).over(last_days))
            .filter("_asked"))
    earlier = F.flatten(F.transform(F.filter("_days", lambda d: d["_day"] < F.col("_day")), lambda d: d["_items"]))
    return days.select("_key", "_day", F.slice(F.sort_array(earlier, asc=False), 1, k).alias("_before"))


def _latest_of_same_day(dated: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """``probes`` with the latest ``k`` items of their day at or before them (``_latest``).

    Both are sorted together by key and day. A running count numbers the items,
    and a range frame of width k on that number collects them, with no join.
    """
    stream = dated.withColumn("_kind", F.lit(0)).unionByName(probes.withColumn("_kind", F.lit(1)), allowMissingColumns=True)
    in_order = (Window.partitionBy("_key", "_day").orderBy("_t", "_kind", "_id")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last_items = Window.partitionBy("_key", "_day").orderBy("_idx").rangeBetween(-(k - 1), 0)
    latest = F.collect_list(F.when(F.col("_kind") == 0, F.struct("_t", "_id", "_item")))
    return (stream.withColumn("_idx", F.sum(1 - F.col("_kind")).over(in_order))
            .withColumn("_latest", latest.over(last_items))
            .filter(F.col("_kind") == 1).select("anomaly_id", "_key", "_day", "_t", "_latest"))


def _one_row_per_incident(incidents: DataFrame, matched: DataFrame) -> DataFrame:
    """Every incident: its matched rows, or one row of NULLs when it has none."""
    ids = incidents.select("anomaly_id")
    return ids.join(matched, "anomaly_id", "left")


def config_context(incidents: DataFrame, changes: DataFrame, k: int = 5,
                   lookback_seconds: int | None = None) -> DataFrame:
    """The latest ``k`` configuration changes of each incident's resource at or
    before the incident, any resource type; no lower bound unless
    ``lookback_seconds`` is given."""
    cols = ["change_id", "capture_time", "change_type", "status"]
    matched = _latest_before(incidents, changes, "resource_id", "capture_time", "change_id", cols, k, lookback_seconds)
    if lookback_seconds is not None:
        matched = matched.filter(F.col("capture_time") >= F.col("event_time") - F.expr(f"INTERVAL {lookback_seconds} SECONDS"))
    return _one_row_per_incident(incidents, matched.drop("event_time")).select("anomaly_id", "rank", *cols)


def context_bounds(t: Column, lookback_seconds: int = 86400, days_before: int = 2) -> Column:
    """Lookup bounds of an incident time: the audit window start, the UTC day,
    the first cost day, and the day as ``yyyy-MM-dd`` text."""
    day = utc_date(t)
    return F.struct((t - F.expr(f"INTERVAL {lookback_seconds} SECONDS")).alias("lookback_start"), t.alias("end"),
                    day.alias("day"), F.date_sub(day, days_before).alias("first_cost_day"),
                    F.date_format(day, "yyyy-MM-dd").alias("day_text"))


@F.pandas_udf(StringType())
def details_json(texts: pd.Series) -> pd.Series:
    """A JSON object re-rendered indented, nested values too; other text as given.
    Spark indents only what has a declared type, and details may have any fields."""
    def indented(text: str | None) -> str | None:
        try:
            value = json.loads(text) if text else None
        except ValueError:
            return text
        return json.dumps(value, indent=2, separators=(",", " : "), ensure_ascii=False) if isinstance(value, dict) else text
    return texts.map(indented)


def audit_context(incidents: DataFrame, audit: DataFrame, k: int = 5, lookback_seconds: int = 86400) -> DataFrame:
    """Up to ``k`` API calls on each incident's resource in
    ``[t - lookback, t]``, newest first; repeated deliveries count once."""
    cols = ["audit_id", "event_time_call", "event_name", "username"]
    names = broadcast_if_small(with_resource_parts(incidents).select(F.col("lookup_name").alias("resource_name")).distinct())
    calls = (audit.join(names, "resource_name", "left_semi").dropDuplicates(["audit_id"])
             .select("audit_id", "resource_name", F.col("event_time").alias("event_time_call"),
                     "event_name", "username"))
    latest = _latest_before(incidents, calls, "resource_name", "event_time_call", "audit_id", cols, k,
                            lookback_seconds)
    in_window = latest.filter(F.col("event_time_call") >= F.col("event_time") - F.expr(f"INTERVAL {lookback_seconds} SECONDS"))
    # Calls before the window are the oldest of the kept ones, so dropping them
    # leaves ranks 1..j contiguous.
    out = _one_row_per_incident(incidents, in_window.drop("event_time"))
    return out.select("anomaly_id", "rank", "audit_id", F.col("event_time_call").alias("event_time"),
                      "event_name", "username")


def cost_context(incidents: DataFrame, day_totals: DataFrame, days_before: int = 2) -> DataFrame:
    """Total daily cost of the incident's UTC day and the ``days_before``
    days before it (the day after is excluded)."""
    d = utc_date("event_time")
    wanted = incidents.select("anomaly_id", F.explode(F.sequence(F.date_sub(d, days_before), d)).alias("cost_date"))
    totals = day_totals.select(F.col("usage_date").alias("cost_date"), "blended_cost_usd")
    matched = wanted.join(totals, "cost_date")
    return _one_row_per_incident(incidents, matched).select("anomaly_id", "cost_date", "blended_cost_usd")


def cost_context_by_service(incidents: DataFrame, snapshot: DataFrame, days_before: int = 2) -> DataFrame:
    """Daily cost of every service and usage type on the incident's UTC day and the
    ``days_before`` days before it. ``snapshot`` has one row per day, service and type."""
    day = utc_date("event_time")
    wanted = incidents.select("anomaly_id", F.explode(F.sequence(F.date_sub(day, days_before), day)).alias("cost_date"))
    cols = ["cost_date", "service_code", "usage_type", "blended_cost_usd"]
    costs = snapshot.withColumnRenamed("usage_date", "cost_date").select(*cols)
    return _one_row_per_incident(incidents, wanted.join(costs, "cost_date")).select("anomaly_id", *cols)


def cost_context_by_resource(incidents: DataFrame, day_totals: DataFrame, cost_lines: DataFrame) -> DataFrame:
    """The daily cost of the incident's resource beside the total, for the days of :func:`cost_context`.

    Names are split on both sides, so a bare id and the full name of a resource match. Only lines of resources with
    incidents are summed, and they are summed before the join.
    """
    names = with_resource_parts(incidents).select("anomaly_id", "lookup_name")
    wanted = broadcast_if_small(names.select("lookup_name").where("lookup_name is not null").distinct())
    lines = with_resource_parts(cost_lines.select(
        F.col("line_item_resource_id").alias("resource_id"), usage_date("line_item_usage_start_date").alias("cost_date"),
        parse_number("line_item_blended_cost").alias("cost")))
    costs = lines.join(wanted, "lookup_name", "left_semi").groupBy("lookup_name", "cost_date").agg(
        exact_sum("cost").alias("resource_cost_usd"))
    days = cost_context(incidents, day_totals).withColumnRenamed("blended_cost_usd", "total_cost_usd")
    return days.join(names, "anomaly_id").join(costs, ["lookup_name", "cost_date"], "left").select(
        "anomaly_id", "cost_date", "resource_cost_usd", "total_cost_usd")


FLOW_TIE_ORDER = ("flow_hour", "destination_ip", "destination_port", "source_ip", "protocol", "vpc_id",
                  "network_interface_id")


def flow_context(incidents: DataFrame, hourly: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest hourly outbound rows of the incident's instance on the
    incident's UTC day.

    The top k per (instance, day) is taken first (Spark's window group limit
    trims each task's rows before the shuffle), only for instance-days that
    have incidents, and then joined to the incidents: at most k rows each.
    """
    probes = (with_resource_parts(incidents)
              .filter(F.col("lookup_name").isNotNull() & F.col("event_time").isNotNull())
              .select("anomaly_id", F.col("lookup_name").alias("_inst"), utc_date("event_time").alias("_day")))
    keys = broadcast_if_small(probes.select("_inst", "_day").distinct())
    rows = hourly.join(keys, (hourly["instance_id"] == keys["_inst"]) & (hourly["flow_date"] == keys["_day"]),
                       "left_semi")
    order = [F.col("total_egress_bytes").desc()] + [F.col(c).asc_nulls_first() for c in FLOW_TIE_ORDER]
    w = Window.partitionBy("instance_id", "flow_date").orderBy(*order)
    top = rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    matched = probes.join(top, (probes["_inst"] == top["instance_id"]) & (probes["_day"] == top["flow_date"]))
    cols = ["rank", "flow_hour", "source_ip", "destination_ip", "destination_port", "network_interface_id",
            "total_egress_bytes"]
    return _one_row_per_incident(incidents, matched.select("anomaly_id", *cols)).select("anomaly_id", *cols)


def money_text(col: Column) -> Column:
    """Money as plain decimal text with two places (never exponent form); NULL stays NULL."""
    return F.when(col.isNotNull(), F.format_string("%.2f", col))


def _section(ctx: DataFrame, id_col: str, line: Column, order: Column, count_name: str, text_name: str,
             header: str) -> DataFrame:
    items = F.sort_array(F.collect_list(F.when(F.col(id_col).isNotNull(), F.struct(order.alias("o"), line.alias("l")))))
    agg = ctx.groupBy("anomaly_id").agg(F.count(id_col).cast("int").alias(count_name), items.alias("_items"))
    body = F.array_join(F.transform("_items", lambda x: x["l"]), "\n")
    return agg.select("anomaly_id", count_name,
                      F.when(F.col(count_name) > 0, F.concat(F.lit(header + "\n"), body)).alias(text_name))


CONFIG_HEADER = "Recent configuration changes (newest first):"
AUDIT_HEADER = "API calls on the resource in the previous day (newest first):"
COST_HEADER = "Account-wide daily blended cost:"
FLOW_HEADER = "Largest outbound flows of the instance that day:"


def render_context(config: DataFrame, audit: DataFrame, cost: DataFrame, flows: DataFrame | None = None) -> DataFrame:
    """One text block per incident: configuration, audit, cost (and flow)
    sections in that order, each a header plus one line per item; empty
    sections are left out. Counts of items per section are returned too."""
    ts = lambda c: F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    cfg = _section(config, "change_id",
                   F.format_string("- change %s at %s: %s, status %s", F.col("change_id").cast("string"),
                                   ts("capture_time"), F.coalesce("change_type", F.lit("unknown")),
                                   F.coalesce("status", F.lit("unknown"))),
                   F.col("rank"), "config_items", "_cfg", CONFIG_HEADER)
    aud = _section(audit, "audit_id",
                   F.format_string("- call %s at %s: %s by %s", F.col("audit_id").cast("string"), ts("event_time"),
                                   F.coalesce("event_name", F.lit("unknown")), F.coalesce("username", F.lit("unknown"))),
                   F.col("rank"), "audit_items", "_aud", AUDIT_HEADER)
    cst = _section(cost, "cost_date",
                   F.format_string("- %s: %s USD", F.date_format("cost_date", "yyyy-MM-dd"),
                                   F.coalesce(money_text(F.col("blended_cost_usd")), F.lit("n/a"))),
                   F.col("cost_date"), "cost_days", "_cst", COST_HEADER)
    out = cfg.join(aud, "anomaly_id").join(cst, "anomaly_id")
    parts = [F.col("_cfg"), F.col("_aud"), F.col("_cst")]
    extra = []
    if flows is not None:
        flw = _section(flows, "rank",
                       F.format_string("- hour %s: %s -> %s port %s, %s bytes", F.col("flow_hour").cast("string"),
                                       F.coalesce("source_ip", F.lit("-")), F.coalesce("destination_ip", F.lit("-")),
                                       F.coalesce(F.col("destination_port").cast("string"), F.lit("-")),
                                       F.col("total_egress_bytes").cast("string")),
                       F.col("rank"), "flow_items", "_flw", FLOW_HEADER)
        out = out.join(flw, "anomaly_id")
        parts.append(F.col("_flw"))
        extra = ["flow_items"]
    context = F.coalesce(F.concat_ws("\n\n", *parts), F.lit(""))
    return out.select("anomaly_id", "config_items", "audit_items", "cost_days", *extra, context.alias("context"))


PROMPT_TEMPLATE = """You are reviewing an unexpected rise in cloud data-transfer (egress) cost.
Explain the most likely root cause and recommend concrete fixes.

Anomaly type: {anomaly_type}
Resource: {resource_id}
Estimated cost impact (USD): {cost_impact}
Anomaly details:
{anomaly_details}

Context gathered around the anomaly:
{context}

Answer with a short root-cause analysis followed by a numbered list of recommended actions."""

PLACEHOLDERS = ("anomaly_type", "resource_id", "cost_impact", "anomaly_details", "context")


def _template_pieces(template: str) -> list[tuple[str, str]]:
    """Split a template into (kind, text) pieces: literal text or a placeholder name."""
    pieces, rest = [], template
    while rest:
        starts = [(rest.find("{" + p + "}"), p) for p in PLACEHOLDERS if rest.find("{" + p + "}") >= 0]
        if not starts:
            pieces.append(("text", rest))
            break
        pos, name = min(starts)
        if pos:
            pieces.append(("text", rest[:pos]))
        pieces.append(("field", name))
        rest = rest[pos + len(name) + 2:]
    found = [t for k, t in pieces if k == "field"]
    if sorted(found) != sorted(PLACEHOLDERS):
        raise ValueError("the template must contain each placeholder exactly once: " + ", ".join(PLACEHOLDERS))
    return pieces


def render_prompts(incidents: DataFrame, context_text: DataFrame, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """Fill the template per incident with type, resource, cost, details and context.

    Defaults: type 'EgressCostSpike', resource and cost 'N/A', details '{}'.
    Details are re-rendered as indented JSON.
    """
    values = {
        "anomaly_type": F.coalesce(F.col("anomaly_type"), F.lit("EgressCostSpike")),
        "resource_id": F.coalesce(F.col("resource_id"), F.lit("N/A")),
        "cost_impact": F.coalesce(money_text(F.col("cost_impact")), F.lit("N/A")),
        "anomaly_details": F.coalesce(details_json(F.col("details")), F.lit("{}")),
        "context": F.coalesce(F.col("context"), F.lit("")),
    }
    pieces = _template_pieces(template)
    joined = incidents.join(context_text.select("anomaly_id", "context"), "anomaly_id", "left")
    staged = joined.select("anomaly_id", *[v.alias("prompt_" + n) for n, v in values.items()])
    names = {"anomaly_type": "prompt_type", "resource_id": "prompt_resource", "cost_impact": "prompt_cost",
             "anomaly_details": "prompt_details", "context": "prompt_context"}
    staged = staged.toDF("anomaly_id", *[names[n] for n in values])
    prompt = F.concat(*[F.lit(t) if k == "text" else F.col(names[t]) for k, t in pieces])
    return staged.select("anomaly_id", "prompt_type", "prompt_resource", "prompt_cost", "prompt_details",
                         "prompt_context", prompt.alias("prompt"))
