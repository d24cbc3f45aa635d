"""Lead attribution: crediting leads, signings and revenue to ad touches.

A *touch* is a paid pageview (search or social channel) with a device, a
campaign id and a hit time.  A touch qualifies for a lead when it was made
on the lead's device within the lookback before registration
(``registered_at - lookback <= logged_at <= registered_at``).

No job forms (lead, touch) pairs: a shared in-branch tablet holds a large
share of all views and many leads, so pairs would grow with the product of
the two.  Instead every rule is rewritten as as-of lookups or range sums
over each device's timeline (:mod:`adpulse.operators.asof`), or as sums
over per-device aggregates where time does not matter.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, functions as F

from adpulse.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, micros, utc_date_text, week_start_text
from adpulse.functions.pageviews import OTHER, PAID_CHANNELS, SEARCH, SOCIAL
from adpulse.operators.asof import DEFAULT_BUCKET, range_sums, segmented_scan, next_in_order
from adpulse.operators.quantiles import median_and_p90
from adpulse.operators.ranking import rank_descending
from adpulse.plans.spend import cost_rows
from adpulse.session import materialize

LOOKBACK_DAYS = 30
HALF_LIFE_DAYS = 7.0
CHANNELS = (SEARCH, SOCIAL, OTHER)


# --- inputs --------------------------------------------------------------------

def dated_views(views: DataFrame) -> DataFrame:
    """Views with a device and a hit time, as (device, t micros, order, channel, campaign)."""
    return (views.where(F.col("device").isNotNull() & F.col("logged_at").isNotNull())
            .select("device", micros(F.col("logged_at")).alias("t"), "log_file", "line_no",
                    "channel", "campaign_id"))


def paid_touches(views: DataFrame) -> DataFrame:
    """Paid views with a device, campaign id and hit time."""
    return (dated_views(views)
            .where(F.col("channel").isin(*PAID_CHANNELS) & F.col("campaign_id").isNotNull()))


def registered_leads(lead_states: DataFrame) -> DataFrame:
    """Leads with a registration time, as (lead_id, device, reg micros, signed, revenue)."""
    return (lead_states.where(F.col("registered_at").isNotNull())
            .select("lead_id", F.col("device_id").alias("device"),
                    micros(F.col("registered_at")).alias("reg"),
                    F.col("signed_at").isNotNull().alias("signed"), "revenue"))


def of_lead_devices(rows: DataFrame, leads: DataFrame) -> DataFrame:
    """The rows whose device has leads.  Most visitors never register, so this leaves few of all views."""
    return rows.join(leads.select("device"), "device", "left_semi").select(*rows.columns)


def _touch_struct() -> F.Column:
    return F.struct("t", "log_file", "line_no", "channel", "campaign_id")


def _credit_report(credited: DataFrame) -> DataFrame:
    return (credited.groupBy(F.col("touch.channel").alias("channel"),
                             F.col("touch.campaign_id").alias("campaign_id"))
            .agg(F.count(F.lit(1)).alias("leads"),
                 F.count(F.when(F.col("signed"), 1)).alias("signed_leads"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(25,2)").alias("revenue"))
            .orderBy("channel", "campaign_id"))


# --- single-touch models ----------------------------------------------------------

def first_touch_attribution(views: DataFrame, lead_states: DataFrame,
                            lookback_days: int = LOOKBACK_DAYS,
                            bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Each lead credited to its earliest qualifying touch (ties: smallest file, line)."""
    lookback = lookback_days * MICROS_PER_DAY
    leads = registered_leads(lead_states).where(F.col("device").isNotNull())
    touches = materialize(of_lead_devices(paid_touches(views), leads))
    found = segmented_scan(touches, leads, ["device"],
                           event_time=F.col("t"), probe_time=F.col("reg") - F.lit(lookback),
                           aggregates={"touch": ("min", _touch_struct())},
                           direction="forward", bucket=bucket)
    return _credit_report(found.where(F.col("touch.t") <= F.col("reg")))


def last_touch_attribution(views: DataFrame, lead_states: DataFrame,
                           lookback_days: int = LOOKBACK_DAYS,
                           bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Each lead credited to its latest qualifying touch (ties: largest file, line)."""
    return _credit_report(last_touches(views, lead_states, lookback_days, bucket))


def last_touches(views: DataFrame, lead_states: DataFrame, lookback_days: int = LOOKBACK_DAYS,
                 bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Leads with their last qualifying touch (leads without one are absent)."""
    lookback = lookback_days * MICROS_PER_DAY
    leads = registered_leads(lead_states).where(F.col("device").isNotNull())
    touches = materialize(of_lead_devices(paid_touches(views), leads))
    found = segmented_scan(touches, leads, ["device"],
                           event_time=F.col("t"), probe_time=F.col("reg"),
                           aggregates={"touch": ("max", _touch_struct())},
                           direction="backward", bucket=bucket)
    return found.where(F.col("touch.t") >= F.col("reg") - F.lit(lookback))


# --- multi-touch models -------------------------------------------------------------

def _spread(touches: DataFrame, leads: DataFrame, lead_weights: dict[str, F.Column],
            lookback: int, bucket: int, direction: str) -> DataFrame:
    """Per touch: sums of lead weights over leads whose window holds the touch.

    A touch at t lies in the window of leads with t <= reg <= t + lookback.
    """
    events = leads.select("device", "reg", *[w.alias(n) for n, w in lead_weights.items()],
                          F.lit(1).alias("_leads"))
    sums = {n: F.col(n) for n in lead_weights}
    sums["_leads"] = F.col("_leads")
    return range_sums(events, touches, ["device"], probe_key=["log_file", "line_no"],
                      event_time=F.col("reg"), low=F.col("t"), high=F.col("t") + F.lit(lookback),
                      sums=sums, bucket=bucket, direction=direction)


def linear_attribution(views: DataFrame, lead_states: DataFrame,
                       lookback_days: int = LOOKBACK_DAYS, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Each lead and its revenue split equally over its qualifying touches.

    Two range-sum passes: touches per lead (n), then, per touch, the sum of
    1/n (and signed/n, revenue/n) over the leads whose window holds it.
    """
    lookback = lookback_days * MICROS_PER_DAY
    leads = materialize(registered_leads(lead_states).where(F.col("device").isNotNull()))
    touches = materialize(of_lead_devices(paid_touches(views), leads))
    counted = range_sums(touches, leads, ["device"], probe_key=["lead_id"],
                         event_time=F.col("t"), low=F.col("reg") - F.lit(lookback), high=F.col("reg"),
                         sums={"n": F.lit(1)}, bucket=bucket)
    touched = counted.where(F.col("n") > 0)
    inv = F.lit(1.0) / F.col("n")
    spread = _spread(touches, touched,
                     {"w": inv, "ws": F.when(F.col("signed"), inv).otherwise(F.lit(0.0)),
                      "wr": F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)) * inv},
                     lookback, bucket, "backward")
    return (spread.where(F.col("_leads") > 0)
            .groupBy("channel", "campaign_id")
            .agg(F.sum("w").alias("credited_leads"), F.sum("ws").alias("credited_signed"),
                 F.sum("wr").alias("credited_revenue"))
            .orderBy("channel", "campaign_id"))


def time_decay_attribution(views: DataFrame, lead_states: DataFrame,
                           lookback_days: int = LOOKBACK_DAYS, half_life_days: float = HALF_LIFE_DAYS,
                           bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Each lead split over its touches with weights halving every ``half_life_days``.

    A touch's weight for a lead is 2^(-(reg - t)/h) / Z(lead), which factors
    as 2^((t - a)/h) * 1/Z'(lead) with Z'(lead) the range sum of 2^((t - a)/h)
    over the lead's window and ``a`` an anchor time.  Time is cut into epochs of
    512 half-lives, each with its start as anchor, so that no power can
    overflow; a touch whose lookback reaches into the next epoch is in both.
    Running sums accumulate where the summed terms shrink, so the window
    differences keep their precision.
    """
    lookback = lookback_days * MICROS_PER_DAY
    half_life = half_life_days * MICROS_PER_DAY
    epoch = int(512 * half_life)

    def epoch_of(t: F.Column) -> F.Column:
        return F.floor(t / F.lit(epoch)).cast("bigint")

    def within_epoch(column: str) -> F.Column:
        return F.concat_ws("|", F.col(column), F.col("epoch").cast("string"))

    both = F.array_distinct(F.array(epoch_of(F.col("t")), epoch_of(F.col("t") + F.lit(lookback))))
    leads = materialize(registered_leads(lead_states).where(F.col("device").isNotNull()))
    touches = materialize(of_lead_devices(paid_touches(views), leads).withColumn("epoch", F.explode(both))
                          .withColumn("device", within_epoch("device")).withColumn("log_file", within_epoch("log_file")))
    growth = F.pow(F.lit(2.0), (F.col("t") - F.col("epoch") * F.lit(epoch)) / F.lit(half_life))
    leads = leads.withColumn("epoch", epoch_of(F.col("reg"))).withColumn("device", within_epoch("device")).drop("epoch")
    normalised = range_sums(touches.withColumn("g", growth), leads, ["device"], probe_key=["lead_id"],
                            event_time=F.col("t"), low=F.col("reg") - F.lit(lookback), high=F.col("reg"),
                            sums={"n": F.lit(1), "z": F.col("g")}, bucket=bucket, direction="backward")
    touched = normalised.where(F.col("n") > 0)
    inv = F.lit(1.0) / F.col("z")
    spread = _spread(touches, touched,
                     {"w": inv, "ws": F.when(F.col("signed"), inv).otherwise(F.lit(0.0)),
                      "wr": F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)) * inv},
                     lookback, bucket, "forward")
    return (spread.where(F.col("_leads") > 0)
            .withColumn("g", growth)
            .groupBy("channel", "campaign_id")
            .agg(F.sum(F.col("g") * F.col("w")).alias("credited_leads"),
                 F.sum(F.col("g") * F.col("ws")).alias("credited_signed"),
                 F.sum(F.col("g") * F.col("wr")).alias("credited_revenue"))
            .orderBy("channel", "campaign_id"))


# --- journeys ------------------------------------------------------------------------

def first_view_latency(views: DataFrame, lead_states: DataFrame) -> DataFrame:
    """Leads with the first view of their device at or before registration.

    The first view is the device's overall earliest view (ties: smallest
    file, line), kept when it is not after registration -- a per-device
    minimum, computed as a partial aggregate.
    """
    firsts = (dated_views(views).groupBy("device")
              .agg(F.min(F.struct("t", "log_file", "line_no", "channel")).alias("first")))
    leads = registered_leads(lead_states).where(F.col("device").isNotNull())
    joined = leads.join(firsts, "device").where(F.col("first.t") <= F.col("reg"))
    return joined.select("lead_id", F.col("first.channel").alias("channel"),
                         ((F.col("reg") - F.col("first.t")) / F.lit(float(MICROS_PER_HOUR))).alias("hours"))


def view_to_registration_latency(views: DataFrame, lead_states: DataFrame) -> DataFrame:
    """Hours from a lead's first visit to registration, by the first visit's channel."""
    latency = first_view_latency(views, lead_states)
    stats = median_and_p90(latency, ["channel"], "hours", count_name="leads")
    return (stats.select("channel", "leads", F.col("median").alias("median_hours"),
                         F.col("p90").alias("p90_hours"))
            .orderBy("channel"))


def _window_channel_firsts(views: DataFrame, leads: DataFrame, lookback: int, bucket: int) -> DataFrame:
    """Per lead and channel: the earliest view of that channel inside the lookback window."""
    per_channel = leads.select(*leads.columns, F.explode(F.array(*[F.lit(c) for c in CHANNELS])).alias("channel"))
    found = segmented_scan(of_lead_devices(dated_views(views), leads), per_channel, ["device", "channel"],
                           event_time=F.col("t"), probe_time=F.col("reg") - F.lit(lookback),
                           aggregates={"first": ("min", F.struct("t", "log_file", "line_no", "channel"))},
                           direction="forward", bucket=bucket)
    return found.where(F.col("first.t") <= F.col("reg"))


def channel_path_counts(views: DataFrame, lead_states: DataFrame, lookback_days: int = LOOKBACK_DAYS,
                        bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Leads by the order in which their device first reached the site through each channel."""
    lookback = lookback_days * MICROS_PER_DAY
    leads = registered_leads(lead_states)
    firsts = _window_channel_firsts(views, leads.where(F.col("device").isNotNull()), lookback, bucket)
    paths = (firsts.groupBy("lead_id")
             .agg(F.concat_ws(">", F.transform(F.array_sort(F.collect_list("first")),
                                               lambda s: s["channel"])).alias("path")))
    per_lead = (leads.join(paths, "lead_id", "left")
                .withColumn("path", F.coalesce("path", F.lit("none"))))
    return (per_lead.groupBy("path")
            .agg(F.count(F.lit(1)).alias("leads"),
                 F.count(F.when(F.col("signed"), 1)).alias("signed_leads"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(25,2)").alias("revenue"))
            .orderBy(F.col("leads").desc(), "path"))


def channel_sets(views: DataFrame, lead_states: DataFrame, lookback: int, bucket: int) -> DataFrame:
    """Per lead with a view in its window: the set of channels seen (as flags) and conversion."""
    leads = registered_leads(lead_states).where(F.col("device").isNotNull())
    sums = {c: F.when(F.col("channel") == c, 1).otherwise(0) for c in CHANNELS}
    counted = range_sums(of_lead_devices(dated_views(views), leads), leads, ["device"], probe_key=["lead_id"],
                         event_time=F.col("t"), low=F.col("reg") - F.lit(lookback), high=F.col("reg"),
                         sums=sums, bucket=bucket)
    seen = [F.col(c) > 0 for c in CHANNELS]
    any_seen = seen[0] | seen[1] | seen[2]
    return counted.where(any_seen).select("lead_id", "signed", *[s.alias("has_" + c) for s, c in zip(seen, CHANNELS)])


def shapley_channel_attribution(views: DataFrame, lead_states: DataFrame,
                                lookback_days: int = LOOKBACK_DAYS,
                                bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Signed leads credited to channels by their Shapley value.

    The coalition value v(T) counts converting leads whose channel set is
    contained in T.  Leads are reduced to counts per channel subset (at most
    eight rows), so the game itself is solved on the driver.
    """
    lookback = lookback_days * MICROS_PER_DAY
    sets = channel_sets(views, lead_states, lookback, bucket)
    mask = sum((F.col("has_" + c).cast("int") * (1 << i) for i, c in enumerate(CHANNELS)), F.lit(0))
    per_mask = {r["mask"]: r["n"] for r in
                sets.where(F.col("signed")).groupBy(mask.alias("mask")).agg(F.count(F.lit(1)).alias("n")).collect()}
    n_players = len(CHANNELS)
    full = (1 << n_players) - 1

    def v(coalition: int) -> int:
        return sum(n for m, n in per_mask.items() if m & ~coalition == 0)

    rows = []
    total = v(full)
    for i, channel in enumerate(CHANNELS):
        value = 0.0
        for coalition in range(full + 1):
            if coalition & (1 << i):
                continue
            size = bin(coalition).count("1")
            weight = math.factorial(size) * math.factorial(n_players - size - 1) / math.factorial(n_players)
            value += weight * (v(coalition | (1 << i)) - v(coalition))
        rows.append((channel, float(value), (float(value) / total) if total else None))
    spark = sets.sparkSession
    return spark.createDataFrame(rows, "channel string, shapley_value double, share double").orderBy("channel")


def markov_transition_counts(views: DataFrame, lead_states: DataFrame, lookback_days: int = LOOKBACK_DAYS,
                             bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Transition counts (from_state, to_state, steps) over all lead journeys.

    A journey is start, the lead's in-window channels with repeats
    collapsed, then conversion or null.  Inner steps are pairs of
    consecutive views on a device with different channels; such a pair
    is a step of every lead whose window holds both views, counted with a
    range sum over the device's leads -- journeys are never materialised.
    """
    lookback = lookback_days * MICROS_PER_DAY
    leads = materialize(registered_leads(lead_states).where(F.col("device").isNotNull()))
    dviews = materialize(of_lead_devices(dated_views(views), leads))
    view_struct = F.struct("t", "log_file", "line_no", "channel")
    firsts = segmented_scan(dviews, leads, ["device"], event_time=F.col("t"),
                            probe_time=F.col("reg") - F.lit(lookback),
                            aggregates={"v": ("min", view_struct)}, direction="forward", bucket=bucket)
    lasts = segmented_scan(dviews, leads, ["device"], event_time=F.col("t"), probe_time=F.col("reg"),
                           aggregates={"v": ("max", view_struct)}, direction="backward", bucket=bucket)
    starts = (firsts.where(F.col("v.t") <= F.col("reg"))
              .groupBy(F.lit("start").alias("from_state"), F.col("v.channel").alias("to_state"))
              .agg(F.count(F.lit(1)).alias("steps")))
    ends = (lasts.where(F.col("v.t") >= F.col("reg") - F.lit(lookback))
            .groupBy(F.col("v.channel").alias("from_state"),
                     F.when(F.col("signed"), F.lit("conversion")).otherwise(F.lit("null")).alias("to_state"))
            .agg(F.count(F.lit(1)).alias("steps")))
    nexts = next_in_order(dviews, ["device"], "t", ["log_file", "line_no"], ["channel"], "nxt", bucket)
    changes = (nexts.where(F.col("nxt").isNotNull() & (F.col("nxt.channel") != F.col("channel"))
                           & (F.col("nxt.t") <= F.col("t") + F.lit(lookback)))
               .select("device", "log_file", "line_no", "t", "channel",
                       F.col("nxt.t").alias("t_next"), F.col("nxt.channel").alias("next_channel")))
    lead_events = leads.select("device", "reg")
    covered = range_sums(lead_events, changes, ["device"], probe_key=["log_file", "line_no"],
                         event_time=F.col("reg"), low=F.col("t_next"), high=F.col("t") + F.lit(lookback),
                         sums={"leads": F.lit(1)}, bucket=bucket)
    inner = (covered.where(F.col("leads") > 0)
             .groupBy(F.col("channel").alias("from_state"), F.col("next_channel").alias("to_state"))
             .agg(F.sum("leads").alias("steps")))
    return starts.unionByName(ends).unionByName(inner)


def _conversion_probability(counts: dict[tuple[str, str], int], removed: str | None) -> float:
    states = ["start", *CHANNELS]
    index = {s: i for i, s in enumerate(states)}
    out_totals: dict[str, int] = {}
    for (a, _), n in counts.items():
        out_totals[a] = out_totals.get(a, 0) + n
    q = np.zeros((len(states), len(states)))
    r = np.zeros(len(states))
    for (a, b), n in counts.items():
        if a == removed or a not in index:
            continue
        p = n / out_totals[a]
        if b == "conversion":
            r[index[a]] += p
        elif b == "null" or b == removed:
            continue
        else:
            q[index[a], index[b]] += p
    # Absorption probability x = Q x + r.
    x = np.linalg.lstsq(np.eye(len(states)) - q, r, rcond=None)[0]
    return float(x[index["start"]])


def markov_chain_attribution(views: DataFrame, lead_states: DataFrame, lookback_days: int = LOOKBACK_DAYS,
                             bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Conversions credited to channels by their removal effect in a first-order Markov chain."""
    counts_df = markov_transition_counts(views, lead_states, lookback_days, bucket)
    counts = {(r["from_state"], r["to_state"]): int(r["steps"]) for r in counts_df.collect()}
    conversions = sum(n for (a, b), n in counts.items() if b == "conversion")
    channels = sorted({a for (a, _) in counts if a != "start"} | {b for (a, b) in counts if a == "start"})
    spark = counts_df.sparkSession
    schema = "channel string, removal_effect double, share double, credited_conversions double"
    base = _conversion_probability(counts, None) if counts else 0.0
    if base <= 0:
        return spark.createDataFrame([], schema)
    effects = {c: 1.0 - _conversion_probability(counts, c) / base for c in channels}
    total = sum(effects.values())
    rows = [(c, e, e / total if total else None, (e / total) * conversions if total else None)
            for c, e in effects.items()]
    return spark.createDataFrame(rows, schema).orderBy("channel")


# --- payback ---------------------------------------------------------------------------

def campaign_return_on_spend(views: DataFrame, lead_states: DataFrame, google_costs: DataFrame,
                             facebook_costs: DataFrame) -> DataFrame:
    """Revenue of last-touch leads for each unit spent, per campaign and week, ranked within the week.

    A lead counts in the week of the touch that gets the credit, so that its revenue
    meets the spend that bought the touch.
    """
    keys = ["channel", "campaign_id", "week_start"]
    spend = (cost_rows(google_costs, facebook_costs).where(F.col("campaign_id").isNotNull())
             .groupBy("channel", "campaign_id", week_start_text(F.col("date")).alias("week_start"))
             .agg(F.sum("cost").alias("spend")))
    touched = week_start_text(utc_date_text(F.timestamp_micros("touch.t")))
    credit = (last_touches(views, lead_states)
              .groupBy(F.col("touch.channel").alias("channel"), F.col("touch.campaign_id").alias("campaign_id"),
                       touched.alias("week_start"))
              .agg(F.count(F.lit(1)).alias("leads"), F.sum("revenue").alias("revenue")))
    weeks = spend.join(credit, keys, "full").select(
        *keys, F.coalesce("spend", F.lit(0)).cast("decimal(28,4)").alias("spend"),
        F.coalesce("leads", F.lit(0)).cast("long").alias("leads"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(25,2)").alias("revenue"))
    rated = materialize(weeks.withColumn("return_on_spend", F.when(
        F.col("spend") > 0, F.col("revenue").cast("double") / F.col("spend").cast("double"))))
    ranked = rank_descending(rated.where(F.col("return_on_spend").isNotNull()), ["week_start"], "return_on_spend", "week_rank")
    unranked = rated.where(F.col("return_on_spend").isNull()).withColumn("week_rank", F.lit(None))
    return (ranked.withColumn("week_rank", F.col("week_rank").cast("int")).unionByName(unranked)
            .select(*rated.columns, "week_rank").orderBy("week_start", F.asc_nulls_last("week_rank"), "channel", "campaign_id"))
