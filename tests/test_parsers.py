"""Edge-case tests for parsing search responses and company info. Malformed inputs are synthetic."""

from __future__ import annotations

import re
from decimal import Decimal

from shelftick import DayRange, Feeds
from shelftick.market.facts import parse_fetches
from shelftick.quality import queries as quality
from shelftick.sources.replies import parse_responses
from shelftick.streaming.queries import stream_ingest_validate
from tests.compare import assert_same_rows
from tests.rows import (
    REFERENCE_DATE,
    make_bar_row,
    make_fetch_row,
    create_feed_df,
    make_landing_row,
    response,
    write_feeds,
)

JSON_INJECTION_PAYLOADS = ['],"x":[1', '],"found":[{}', "]}", ",{}", '],"closed":true}']


def priced(amount: str) -> str:
    listing = (
        f'"itemId": "L1", "title": "\\"value\\": 1}}", "price": {{"value" : {amount}}}'
    )
    return f'{{"itemSummaries": [{{{listing}}}]}}'


def test_response_parsing_rejects_malformed_json_and_preserves_precision(
    spark, tmp_path
):
    amounts = [
        "1.00499999999999999999",
        '"1.00499999999999999999"',
        "100499999999999999999e-20",
    ]
    bodies = [
        *map(priced, amounts),
        priced("01.5"),
        *(priced("2") + suffix for suffix in JSON_INJECTION_PAYLOADS),
    ]
    responses = [response(body=body) for body in bodies]
    assert_same_rows(
        parse_responses(create_feed_df(spark, "search_responses", responses)).select(
            "reason", "price", "title"
        ),
        [(None, 1, '"value": 1}')] * 3 + [("malformed_body", 0, "")] * 6,
    )
    streamed_df = stream_ingest_validate(
        spark, str(write_feeds(tmp_path, search_responses=responses))
    )
    assert_same_rows(
        streamed_df.select("responses", "total_records", "valid_price_sum"), [(9, 3, 3)]
    )


def test_landed_record_parsing_rejects_malformed_json_and_preserves_sign_on_underflow(
    spark, tmp_path
):
    stock = {"symbol": "AAA", "currency": "USD", "collected_at": "2025-10-30 11:00:00"}
    payloads = [
        stock | {"current_price": price} for price in ("1e-400", " -1e-400", "0e-400")
    ]
    records = [
        make_landing_row("stock", payload, n)
        for n, payload in enumerate([*payloads, '{}],"x":[1'])
    ]
    issues_df = quality.landed_record_issues(
        spark, str(write_feeds(tmp_path, landed_records=records))
    )
    assert_same_rows(
        issues_df.select("batch_id", "rule"),
        [(1, "positive_number"), (2, "positive_number"), (3, "malformed_record")],
    )


def test_very_large_previous_close_is_not_treated_as_missing(spark):
    fetches = [
        make_fetch_row({"previousClose": value})
        for value in (1e19, 1e21, -1e300, "1e21")
    ]
    bars = [
        make_bar_row(2, 9),
        make_bar_row(1, 10),
        make_bar_row(2, 1e30, symbol="BIG"),
        make_bar_row(1, 3e30, symbol="BIG"),
    ]
    quotes_df = parse_fetches(
        create_feed_df(spark, "company_info", [*fetches, make_fetch_row(symbol="BIG")]),
        create_feed_df(spark, "price_bars", bars),
        create_feed_df(spark, "tracked_symbols", []),
    )
    actual = (
        quotes_df.orderBy("fetch_id")
        .select("day_change", "day_change_percent")
        .collect()
    )
    assert actual == [(None, -100)] * 3 + [(1, Decimal("11.1111")), (None, 200)]


def test_single_day_parse_prunes_later_bars_with_unbounded_lookback(
    spark, tmp_path, capsys
):
    bars = [
        make_bar_row(900, 3),
        make_bar_row(800, 8),
        make_bar_row(700, 10),
        make_bar_row(2, None),
        make_bar_row(1, float("nan")),
        make_bar_row(0, 99),
    ]
    feeds = Feeds(
        spark, write_feeds(tmp_path, company_info=[make_fetch_row()], price_bars=bars)
    )
    input_dfs = map(feeds.read, ("company_info", "price_bars", "tracked_symbols"))
    quotes_df = parse_fetches(*input_dfs, DayRange.single(REFERENCE_DATE))
    assert_same_rows(quotes_df.select("current_price", "day_change"), [(10, 2)])
    quotes_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        re.search(r"PushedFilters: .*LessThan\(bar_time,2025-10-30", plan)
        and "LeftSemi" in plan
    )
