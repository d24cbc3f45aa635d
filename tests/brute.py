"""Pair-by-pair reference implementations in pandas, for small inputs only."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

PAID = ("search", "social")
CHANNELS = ("search", "social", "other")


def touches(views: pd.DataFrame) -> pd.DataFrame:
    return views[views.channel.isin(PAID) & views.device.notna() & views.campaign_id.notna()
                 & views.logged_at.notna()]


def dated(views: pd.DataFrame) -> pd.DataFrame:
    return views[views.device.notna() & views.logged_at.notna()]


def registered(leads: pd.DataFrame) -> pd.DataFrame:
    return leads[leads.registered_at.notna()]


def window_pairs(leads, views, days=30):
    pairs = registered(leads).merge(views, left_on="device_id", right_on="device")
    lookback = pd.Timedelta(days=days)
    return pairs[(pairs.logged_at >= pairs.registered_at - lookback) & (pairs.logged_at <= pairs.registered_at)]


def credit(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.assign(s=rows.signed_at.notna(), r=rows.revenue.astype(float).fillna(0.0))
    return (rows.groupby(["channel", "campaign_id"])
            .agg(leads=("lead_id", "count"), signed_leads=("s", "sum"), revenue=("r", "sum")).reset_index())


def first_touch(leads, views):
    p = window_pairs(leads, touches(views)).sort_values(["lead_id", "logged_at", "log_file", "line_no"])
    return credit(p.groupby("lead_id").head(1))


def last_touch(leads, views):
    p = window_pairs(leads, touches(views)).sort_values(["lead_id", "logged_at", "log_file", "line_no"])
    return credit(p.groupby("lead_id").tail(1))


def split_credit(leads, views, weights):
    p = window_pairs(leads, touches(views)).copy()
    p["raw"] = weights(p)
    p["w"] = p.raw / p.groupby("lead_id").raw.transform("sum")
    p["ws"] = p.w * p.signed_at.notna()
    p["wr"] = p.w * p.revenue.astype(float).fillna(0.0)
    return p.groupby(["channel", "campaign_id"])[["w", "ws", "wr"]].sum().reset_index()


def journeys(leads, views):
    p = window_pairs(leads, dated(views)).sort_values(["lead_id", "logged_at", "log_file", "line_no"])
    out = {}
    for lead_id, part in p.groupby("lead_id"):
        out[lead_id] = (list(part.channel), bool(part.signed_at.notna().iloc[0]))
    return out


def channel_paths(leads, views):
    p = window_pairs(leads, dated(views)).sort_values(["lead_id", "logged_at", "log_file", "line_no"])
    paths = {}
    for lead_id, part in p.groupby("lead_id"):
        seen = []
        for c in part.channel:
            if c not in seen:
                seen.append(c)
        paths[lead_id] = ">".join(seen)
    reg = registered(leads).copy()
    reg["path"] = reg.lead_id.map(paths).fillna("none")
    reg["s"] = reg.signed_at.notna()
    reg["r"] = reg.revenue.astype(float).fillna(0.0)
    return reg.groupby("path").agg(leads=("lead_id", "count"), signed_leads=("s", "sum"),
                                   revenue=("r", "sum")).reset_index()


def markov(leads, views):
    counts = {}
    converting = 0
    for chans, conv in journeys(leads, views).values():
        walk = ["start"]
        for c in chans:
            if walk[-1] != c:
                walk.append(c)
        walk.append("conversion" if conv else "null")
        converting += conv
        for a, b in zip(walk, walk[1:]):
            counts[(a, b)] = counts.get((a, b), 0) + 1

    def prob(removed):
        states = ["start", *CHANNELS]
        idx = {s: i for i, s in enumerate(states)}
        out = {}
        for (a, _), n in counts.items():
            out[a] = out.get(a, 0) + n
        q = np.zeros((4, 4))
        r = np.zeros(4)
        for (a, b), n in counts.items():
            if a == removed:
                continue
            if b == "conversion":
                r[idx[a]] += n / out[a]
            elif b not in ("null", removed):
                q[idx[a], idx[b]] += n / out[a]
        return np.linalg.lstsq(np.eye(4) - q, r, rcond=None)[0][0]

    base = prob(None)
    chans = sorted({c for (a, b) in counts for c in (a, b) if c in CHANNELS})
    effects = {c: 1 - prob(c) / base for c in chans}
    total = sum(effects.values())
    return {c: (e, e / total, e / total * converting) for c, e in effects.items()}


def shapley(leads, views):
    sets = [frozenset(ch) for ch, conv in journeys(leads, views).values() if conv]

    def v(coalition):
        return sum(1 for s in sets if s <= coalition)

    out = {}
    for c in CHANNELS:
        others = [o for o in CHANNELS if o != c]
        value = 0.0
        for size in range(len(others) + 1):
            from itertools import combinations
            for combo in combinations(others, size):
                t = frozenset(combo)
                w = math.factorial(size) * math.factorial(len(CHANNELS) - size - 1) / math.factorial(len(CHANNELS))
                value += w * (v(t | {c}) - v(t))
        out[c] = value
    return out
