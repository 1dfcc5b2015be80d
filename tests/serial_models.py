"""Plain-Python, one-record-at-a-time models of the loading rules, used to check the Spark jobs.

They read the same Parquet tables with pyarrow and apply each rule serially,
the way a single-process loader would, with no shared code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq

ISO = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")


def rows(folder, name):
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def day_key(text):
    if not isinstance(text, str) or not ISO.fullmatch(text):
        return None
    y, m, d = (int(x) for x in text.split("-"))
    try:
        return int(dt.date(y, m, d).strftime("%Y%m%d"))
    except ValueError:
        return None


def cents(value):
    if value is None or isinstance(value, bool):
        return None
    try:
        x = float(value)
    except (TypeError, ValueError):
        return None
    if math.isnan(x) or math.isinf(x):
        return None
    return int(x * 100)


def integer(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value
    if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+", value.strip()):
        return int(value)
    return None


def lookback(as_of: dt.date):
    month = as_of.month - 6
    year = as_of.year + (month - 1) // 12
    month = (month - 1) % 12 + 1
    day = as_of.day
    while True:
        try:
            low = dt.date(year, month, day)
            break
        except ValueError:
            day -= 1
    return int(low.strftime("%Y%m%d")), int(as_of.strftime("%Y%m%d"))


def parsed(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def watch_order(folder):
    order = {}
    for r in rows(folder, "watchlist"):
        order[r["ticker"]] = min(order.get(r["ticker"], r["ticker_ord"]), r["ticker_ord"])
    return order


def distinct(records, key):
    seen, out = set(), []
    for r in records:
        k = tuple(r[c] for c in key)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


# ----- prices ---------------------------------------------------------------------------------------
def bar_day(ts):
    return ts.year * 10000 + ts.month * 100 + ts.day


def price_runs(folder, responses_in_order, window_of, cap):
    """Apply responses in order; each takes its first ``cap`` bars (by ts) on days not yet stored."""
    stock_ids = {r["ticker"]: r["stock_id"] for r in rows(folder, "stocks")}
    stored = defaultdict(set)
    for r in rows(folder, "stock_prices"):
        stored[r["stock_id"]].add(r["date"])
    out = []
    for (symbol, fetched_at), bars in responses_in_order:
        low, high = window_of(fetched_at)
        key = stock_ids.get(symbol, ("new", symbol))
        fresh = [b for b in sorted(bars, key=lambda b: b["ts"])
                 if low <= bar_day(b["ts"]) <= high and bar_day(b["ts"]) not in stored[key]]
        if cap is not None:
            fresh = fresh[:cap]
        for b in fresh:
            close = None if b["close"] is None or math.isnan(b["close"]) else b["close"]
            out.append((symbol, fetched_at, bar_day(b["ts"]), close))
        stored[key].update(bar_day(b["ts"]) for b in fresh)
    return out


def grouped_bars(folder, watched_only=True):
    order = watch_order(folder)
    bars = distinct(rows(folder, "price_feed"), ["symbol", "fetched_at", "ts"])
    responses = defaultdict(list)
    for b in bars:
        if not watched_only or b["symbol"] in order:
            responses[(b["symbol"], utc(b["fetched_at"]))].append(b)
    return responses


def ingest_prices(folder, cap=6, as_of=dt.date(2024, 12, 31)):
    responses = grouped_bars(folder)
    latest = {}
    for symbol, fetched_at in responses:
        latest[symbol] = max(latest.get(symbol, fetched_at), fetched_at)
    chosen = sorted(((k, v) for k, v in responses.items() if latest[k[0]] == k[1]), key=lambda kv: kv[0][0])
    return price_runs(folder, chosen, lambda _: lookback(as_of), cap)


def stream_prices(folder, cap=6):
    responses = grouped_bars(folder)
    ordered = sorted(responses.items(), key=lambda kv: (kv[0][1], kv[0][0]))
    return price_runs(folder, ordered, lambda fetched_at: lookback(fetched_at.date()), cap)


# ----- dividends and insider ------------------------------------------------------------------------
def json_responses(folder, table):
    return distinct(rows(folder, table), ["symbol", "fetched_at", "page"])


def dividend_outcome(rec):
    date, amount = rec.get("date"), rec.get("dividend")
    if not date or amount is None:
        return None
    key, value = day_key(date), cents(amount)
    if key is None or value is None:
        return None
    return key, value


def insider_outcome(rec):
    filing, trade = rec.get("filingDate"), rec.get("transactionDate")
    if not filing or not trade:
        return None
    f, t = day_key(filing), day_key(trade)
    if f is None or t is None:
        return None
    price = cents(rec["transactionPrice"]) if "transactionPrice" in rec else 0
    if price is None:
        return None
    values = []
    for k in ("share", "change"):
        if k not in rec:
            values.append(0)
        elif rec[k] is None:
            values.append(None)
        else:
            v = integer(rec[k])
            if v is None:
                return None
            values.append(v)
    return (f, t, price, *values)


def record_runs(folder, table, array_key, classify, cap, latest_only):
    order = watch_order(folder)
    responses = [r for r in json_responses(folder, table) if r["symbol"] in order]
    if latest_only:
        latest = {}
        for r in responses:
            latest[r["symbol"]] = max(latest.get(r["symbol"], utc(r["fetched_at"])), utc(r["fetched_at"]))
        responses = [r for r in responses if utc(r["fetched_at"]) == latest[r["symbol"]]]
    out = []
    for r in sorted(responses, key=lambda r: (utc(r["fetched_at"]), r["symbol"], r["page"])):
        doc = parsed(r["body"]) if r["status"] < 400 else None
        records = doc.get(array_key) if isinstance(doc, dict) else None
        kept = 0
        for pos, rec in enumerate(records if isinstance(records, list) else []):
            result = classify(rec) if isinstance(rec, dict) else None
            if result is None:
                continue
            if cap is not None and kept >= cap:
                break
            kept += 1
            out.append((r["symbol"], utc(r["fetched_at"]), pos, *result))
    return out


# ----- news -----------------------------------------------------------------------------------------
def article_score(art):
    entities = art.get("entities") or []
    scores = [e["sentiment_score"] for e in entities if isinstance(e, dict) and "sentiment_score" in e]
    if any(s is None or isinstance(s, (bool, str)) for s in scores):
        return None
    return sum(scores) / len(scores) if scores else 0.0


def fetch_articles(pages):
    """Articles of one fetch: pages 1, 2, ... until a missing, failed or empty page."""
    by_page = {p["page"]: p for p in pages}
    out, page = [], 1
    while page in by_page:
        p = by_page[page]
        doc = parsed(p["body"]) if p["status"] < 400 else None
        data = doc.get("data") if isinstance(doc, dict) else None
        if not isinstance(data, list) or not data:
            break
        for pos, art in enumerate(data):
            out.append((page, pos, art))
        page += 1
    return out


def news_fetches(folder, latest_only):
    order = watch_order(folder)
    pages = [p for p in json_responses(folder, "news_feed") if p["symbol"] in order and p["language"] == "en"]
    if latest_only:
        latest = {}
        for p in pages:
            latest[p["symbol"]] = max(latest.get(p["symbol"], utc(p["fetched_at"])), utc(p["fetched_at"]))
        pages = [p for p in pages if latest[p["symbol"]] == utc(p["fetched_at"])]
    fetches = defaultdict(list)
    for p in pages:
        fetches[(p["symbol"], utc(p["fetched_at"]))].append(p)
    return fetches, order


def claim_runs(folder, fetches_in_order, cap):
    taken = {r["url"] for r in rows(folder, "news") if r["url"] is not None}
    out = []
    for (symbol, fetched_at), pages in fetches_in_order:
        takes = 0
        for page, pos, art in fetch_articles(pages):
            if cap is not None and takes >= cap:
                break
            url = art.get("url", "No URL")
            score = article_score(art)
            if score is None:
                continue
            if url is not None and url in taken:
                continue
            if url is not None:
                taken.add(url)
            takes += 1
            out.append((symbol, fetched_at, page, pos, url, art.get("title", "No Title"), score))
    return out


def ingest_news(folder, cap=6):
    fetches, order = news_fetches(folder, latest_only=True)
    ordered = sorted(fetches.items(), key=lambda kv: order[kv[0][0]])
    return claim_runs(folder, ordered, cap)


def stream_news(folder, cap=6):
    fetches, order = news_fetches(folder, latest_only=False)
    ordered = sorted(fetches.items(), key=lambda kv: (kv[0][1], order[kv[0][0]]))
    return claim_runs(folder, ordered, cap)


# ----- load counts ----------------------------------------------------------------------------------
def failed(response):
    return response["status"] >= 400 or parsed(response["body"]) is None


def load_counts(folder, cap=6, as_of=dt.date(2024, 12, 31)):
    """Per (ticker, feed, outcome) counts of one loading run, nonzero only."""
    counts = Counter()
    low, high = lookback(as_of)
    stock_ids = {r["ticker"]: r["stock_id"] for r in rows(folder, "stocks")}
    stored = defaultdict(set)
    for r in rows(folder, "stock_prices"):
        stored[r["stock_id"]].add(r["date"])
    responses = grouped_bars(folder)
    latest = {}
    for symbol, fetched_at in responses:
        latest[symbol] = max(latest.get(symbol, fetched_at), fetched_at)
    for (symbol, fetched_at), bars in responses.items():
        if latest[symbol] != fetched_at:
            continue
        known_days = stored.get(stock_ids.get(symbol, ("new", symbol)), set())
        candidates = 0
        for b in bars:
            day = bar_day(b["ts"])
            if not low <= day <= high:
                counts[(symbol, "prices", "skipped")] += 1
            elif day in known_days:
                counts[(symbol, "prices", "known")] += 1
            else:
                candidates += 1
        loaded = candidates if cap is None else min(cap, candidates)
        counts[(symbol, "prices", "loaded")] += loaded
        counts[(symbol, "prices", "over_cap")] += candidates - loaded

    order = watch_order(folder)
    for feed, table, key, classify in (("dividends", "dividend_feed", "historical", dividend_outcome),
                                    ("insider", "insider_feed", "data", insider_outcome)):
        mine = [r for r in json_responses(folder, table) if r["symbol"] in order]
        last = {}
        for r in mine:
            last[r["symbol"]] = max(last.get(r["symbol"], utc(r["fetched_at"])), utc(r["fetched_at"]))
        for r in mine:
            if utc(r["fetched_at"]) != last[r["symbol"]]:
                continue
            if failed(r):
                counts[(r["symbol"], feed, "failed_payload")] += 1
                continue
            doc = parsed(r["body"])
            records = doc.get(key) if isinstance(doc, dict) else None
            valid = 0
            for rec in records if isinstance(records, list) else []:
                missing = (not rec.get("date") or rec.get("dividend") is None) if feed == "dividends" else \
                    (not rec.get("filingDate") or not rec.get("transactionDate"))
                if missing:
                    counts[(r["symbol"], feed, "skipped")] += 1
                elif classify(rec) is None:
                    counts[(r["symbol"], feed, "rejected")] += 1
                else:
                    valid += 1
            loaded = valid if cap is None else min(cap, valid)
            counts[(r["symbol"], feed, "loaded")] += loaded
            counts[(r["symbol"], feed, "over_cap")] += valid - loaded

    fetches, _ = news_fetches(folder, latest_only=True)
    stored_urls = {r["url"] for r in rows(folder, "news") if r["url"] is not None}
    claims = ingest_news(folder, cap)
    claimed = {(c[0], c[2], c[3]) for c in claims}
    claimer = {c[4]: order[c[0]] for c in claims if c[4] is not None}
    for (symbol, _), pages in fetches.items():
        by_page = {p["page"]: p for p in pages}
        page = 1
        while page in by_page:
            p = by_page[page]
            doc = parsed(p["body"]) if p["status"] < 400 else None
            data = doc.get("data") if isinstance(doc, dict) else None
            if not isinstance(data, list) or not data:
                if failed(p):
                    counts[(symbol, "news", "failed_payload")] += 1
                break
            page += 1
        seen = set()
        for page_no, pos, art in fetch_articles(pages):
            url = art.get("url", "No URL")
            if url is not None and url in stored_urls:
                outcome = "known"
            elif article_score(art) is None:
                outcome = "rejected"
            elif (symbol, page_no, pos) in claimed:
                outcome = "loaded"
            elif url is not None and (url in seen or claimer.get(url, 10**18) < order[symbol]):
                outcome = "taken"
            else:
                outcome = "over_cap"
            if outcome not in ("known", "rejected") and url is not None:
                seen.add(url)
            counts[(symbol, "news", outcome)] += 1
    return +counts
