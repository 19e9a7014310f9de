"""Synthetic feeds covering boundary and invalid values for every validation rule."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from tests.rows import (
    REFERENCE_NOON,
    make_bar_row,
    make_fetch_row,
    item,
    make_landing_row,
    make_time_columns,
    product,
    quote,
    report,
    response,
)

NAN, INFINITY = float("nan"), float("inf")
MICROSECOND = timedelta(microseconds=1)
BLANKS = [None, "", " ", "\t\n", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}\x85"]
# Falls in the daylight saving time gap of the test session's time zone.
DST_GAP_TIME = datetime(2025, 9, 28, 3, 10)


def _build_variants(row_factory, **column_values) -> list[dict]:
    return [
        row_factory(**{column: value})
        for column, values in column_values.items()
        for value in values
    ]


def _products() -> list[dict]:
    day = timedelta(hours=24)
    clock_skew = timedelta(minutes=5)
    rows = _build_variants(
        product,
        item_id=[
            *BLANKS,
            "a" * 50,
            "a" * 51,
            "id\n",
            "id\r",
            "id\n\n",
            "a b" * 20,
            "é",
            "~x",
        ],
        title=[
            *BLANKS,
            "x" * 200,
            "y" * 201,
            "🔥" * 200,
            "<b>x",
            "a <> b",
            "<\n>",
            "> x <",
        ],
        price=[None, 0, -0.5, -1200, 0.01, 100000, 100000.01, 99999999.99],
        currency=[*BLANKS, "usd", "Eur", "XXX", "USD ", "USD\n"],
        category=[
            *BLANKS,
            "electronics",
            "Electronics ",
            "Home & Garden",
            "it's 100%s",
        ],
        seller=[*BLANKS, "s" * 80, "s" * 81, "\N{GRINNING FACE}", "￮"],
        location=[None, "", "l" * 100, "l" * 101],
        condition=[None, "Used", "new", "For parts or not working"],
        collected_at=[
            None,
            REFERENCE_NOON - day,
            REFERENCE_NOON - day - MICROSECOND,
            REFERENCE_NOON + clock_skew,
            REFERENCE_NOON + clock_skew + MICROSECOND,
        ],
        shipping_cost=[25, 25.01],
        listing_type=["", "AUCTION"],
    )
    counts = [(0, 0), (0, None), (None, 3), (8, 2), (8, 3), (-4, -2)]
    rows += [
        product(view_count=views, watch_count=watchers) for views, watchers in counts
    ]

    # One listing that changes price and category, with ties, a late row and a newer invalid one.
    history = [(95, 10), (60, 10), (45, 12), (44, 12), (30, 10), (29, 11)]
    history += [(2, 11), (2, 13), (1, -1)]
    rows += [
        product(item_id="moves", price=price, **make_time_columns(age))
        for age, price in history
    ]
    rows += [
        product(item_id="moves", price=7, category="Sports", collected_at=DST_GAP_TIME),
        product(item_id="early", **make_time_columns(120)),
        product(item_id="ahead", **make_time_columns(-5)),
    ]
    rows += [
        product(
            item_id="busy",
            price=price,
            collected_at=REFERENCE_NOON - timedelta(seconds=7 * step),
        )
        for step, price in enumerate([1, 1, 2, 1, 3, 3, 3, 1, 1, 1, 2, 2] * 4)
    ]

    titles = [
        "Acme Turbo Blender X200 Steel",
        "steel, BLENDER turbo acme x200 acme",
        "Acme Turbo Blender X200 Steel Pro",
        "Acme Turbo Blender X200 Steel Pro Family Pack",
        "Turbo Blender X200 Steel Pro Family Pack Boxed",
        "搅拌机",
        "a",
        "A!",
    ]
    rows += [
        product(title=title, seller=seller, price=price, category=category)
        for title in titles
        for seller, price, category in [
            ("north", 30, "Computers"),
            ("north", 32, "Computers"),
            ("", 30, "Computers"),
            (None, 1, "Computers"),
            (f"only{len(title)}", 0.03, "Computers"),
            ("south", 99999999.99, "Fashion"),
            ("north", 0.01, "Fashion"),
        ]
    ]
    return rows + rows[::9]


def _quotes() -> list[dict]:
    rows = _build_variants(
        quote,
        symbol=[*BLANKS, "aapl", "ABCDE", "ABCDEF", "AB\n", "AB\r", " AB", "BRK.B"],
        current_price=[None, 0, -1, 0.0001],
        currency=[*BLANKS, "gbp", "SEK"],
        market_cap=[None, 0, -1],
        volume=[None, 0, -1],
        day_change_percent=[None, 0, 50, -50, 50.0001, -61.505, 61.515, 9999.9999],
        collected_at=[
            None,
            REFERENCE_NOON - timedelta(days=2),
            REFERENCE_NOON + timedelta(days=2),
        ],
    )
    market_caps = {
        "BBB": 200_000_000_000,
        "CCC": 10_000_000_000,
        "DDD": None,
        "EEE": 9_999_999_999,
    }
    sectors = ["", None, "Media", "Media"]
    rows += [
        quote(
            symbol=symbol,
            market_cap=market_cap,
            sector=sector,
            day_change_percent=change,
        )
        | make_time_columns(age)
        for (symbol, market_cap), sector in zip(
            market_caps.items(), sectors, strict=True
        )
        for age, change in [
            (110, 1),
            (99, 2),
            (60, 2),
            (45, -3),
            (44, 2),
            (30, 2),
            (3, None),
        ]
    ]
    return [
        *rows,
        quote(
            current_price=-1,
            volume=None,
            day_change_percent=None,
            **make_time_columns(7),
        ),
    ]


def _responses() -> list[dict]:
    amounts = [
        None,
        0,
        7,
        1.005,
        "-3",
        " 18.5 ",
        "1.2e3",
        "+.5",
        "5.",
        "0.004",
        "1e-30",
    ]
    amounts += [
        "99999999.994",
        "99999999.995",
        "999999.995",
        "1e400",
        "1,299.00",
        "1_0",
        "12d",
    ]
    amounts += ["", "n/a", "NaN", "Infinity", "\t5", "5\n", True, [1], {"a": 1}]
    end_dates = [
        "2025-09-28T03:10:00.000Z",
        "2025-09-28T03:10:00",
        "2025-11-01T10:00:00+05:30",
    ]
    end_dates += ["2025-02-30T10:00:00.000Z", "soon", ""]
    shipping = [None, [], [{}], [None], [{"shippingCost": {}}]]
    shipping += [[{}, {"shippingCost": {"value": 1}}]]
    shipping += [
        [{"shippingCost": {"value": amount, "currency": "USD"}}] for amount in amounts
    ]
    items = _build_variants(
        item,
        price=[
            None,
            {},
            {"value": "1", "currency": " "},
            *({"value": a} for a in amounts),
        ],
        shippingOptions=shipping,
        itemEndDate=end_dates,
        itemId=[None, " ", 17],
        title=[None, 'quote " and \\ and 🔥'],
        seller=[None, {}, "bare name", {"username": " padded "}],
        buyingOptions=[[], [None], ["AUCTION", "BEST_OFFER"], "AUCTION"],
    )
    valid_body = (
        '{"itemSummaries": [{"itemId": "L0", "title": "x", "price": {"value": "1"}}]}'
    )
    bodies = [
        None,
        "",
        " ",
        "null",
        "7",
        "[]",
        f"[{valid_body}]",
        "<html>timeout</html>",
        "{}",
    ]
    bodies += [
        valid_body[:-1],
        valid_body[:-9],
        valid_body + "x",
        valid_body + valid_body,
        valid_body.replace('"', "'"),
    ]
    bodies += ['{"errors": [{"code": 1}]}', '{"errors": []}', '{"errors": "down"}']
    bodies += [
        '{"errors": [], "itemSummaries": []}',
        '{"errors": [], "itemSummaries": null}',
    ]
    bodies += [
        '{"itemSummaries": 5}',
        '{"errors": {"code": 1},' + valid_body[1:],
        f" {valid_body}\n",
    ]
    rows = [
        response(*items, {}),
        *(response(body=body, **make_time_columns(1)) for body in bodies),
    ]
    return [*rows, *rows[:3], response(body=None, **make_time_columns(20))]


def _fetches() -> list[dict]:
    numbers = [
        None,
        "12",
        "Infinity",
        True,
        0,
        -2,
        1.23455,
        -1.23455,
        99.99995,
        2.5e9,
        1e19,
        1e60,
    ]
    keys = [
        "previousClose",
        "marketCap",
        "trailingPE",
        "beta",
        "totalCash",
        "profitMargins",
    ]
    symbols = ["AAA", "BBB", "CCC", "NONE"]
    rows = [
        make_fetch_row(dict.fromkeys(keys, number), symbol=symbol)
        for index, number in enumerate(numbers)
        for symbol in ("AAA", f"N{index}")
    ]
    rows += [
        make_fetch_row(symbol=symbol, **make_time_columns(age))
        for symbol in symbols
        for age in (0, 2, 3, 4, 200)
    ]
    rows += [
        make_fetch_row({"longName": "Long Name", "currency": ""}, symbol=s)
        for s in symbols
    ]
    rows += [
        make_fetch_row(info=text)
        for text in (None, "", "[]", '{"longName": "', "{} {}", "null")
    ]
    return rows + rows[:4]


def _bars() -> list[dict]:
    later_fetch = {"fetched_at": REFERENCE_NOON + timedelta(days=1)}
    rows = [
        make_bar_row(age, close)
        for age, close in [(125, 8), (31, 9), (30, 0), (4, 10.00005), (0, 13)]
    ]
    rows += [
        make_bar_row(3, 11),
        make_bar_row(3, NAN, **later_fetch),
        make_bar_row(2, INFINITY),
        make_bar_row(1, None),
        make_bar_row(1, 12, **later_fetch),
    ]
    rows += [
        make_bar_row(-1, 14),
        make_bar_row(9, 5, open_price=NAN, high_price=-INFINITY, volume=None),
    ]
    rows += [
        make_bar_row(3, 1e9, symbol="BBB"),
        make_bar_row(5, 0.0001, symbol="CCC"),
        make_bar_row(3, 500, symbol="CCC"),
    ]
    rows += [
        make_bar_row(
            0,
            20 + step,
            bar_interval="5m",
            bar_time=DST_GAP_TIME + timedelta(minutes=step),
        )
        for step in range(-15, 60, 5)
    ]
    return rows + rows[::5]


def _landed() -> list[dict]:
    common_fields = {"collected_at": "2025-10-30T12:00:00", "currency": "USD"}
    listing = {
        "item_id": "L1",
        "title": "Lamp",
        "price": 5,
        "category": "Sports",
        **common_fields,
    }
    stock = {"symbol": "AAA", "current_price": 5, **common_fields}
    values = [None, "", " ", "12.7", " -3 ", "1e3", "1_0", "NaN", "Infinity"]
    values += ["9" * 30, "-" + "9" * 30]
    values += [0, 12.7, -0.5, -1, -1e30, True, [1], {"a": 1}]
    timestamps = [
        "2025-10-30 12:00:00.123456789",
        "2025-09-28T03:10:00",
        "2025-02-30T12:00:00",
        17,
    ]
    timestamps += [
        "2025-10-30",
        "2025-10-30T24:00:00",
        "2025-10-30T12:00:60",
        "2025-10-30T12:00:00Z",
    ]
    rows = [
        make_landing_row(
            data_type, {**valid_record, key: value}, batch_id=100 * index + len(key)
        )
        for data_type, valid_record, extra_keys in [
            ("product", listing, ["seller", "location"]),
            ("stock", stock, ["day_change_percent", "volume", "market_cap"]),
        ]
        for key in [*valid_record, *extra_keys]
        for index, value in enumerate(timestamps if key == "collected_at" else values)
    ]
    rows += [
        make_landing_row("product", text)
        for text in (None, "", "[]", "{}", '{"item_id": "', "{}x")
    ]
    return rows + [
        make_landing_row(data_type, stock) for data_type in (None, "Stock", "review")
    ]


def _reports() -> list[dict]:
    midnight = datetime(2025, 10, 31)
    start = datetime(2025, 7, 23)
    boundaries = [
        midnight,
        midnight - timedelta(days=1),
        start,
        start - timedelta(days=1),
    ]
    rows = [
        report(generated_at=boundary + offset)
        for boundary in boundaries
        for offset in (-MICROSECOND, 0 * MICROSECOND, MICROSECOND)
    ]
    rows += [report(quality_score=score, error_issues=None) for score in (89.99, 90, 0)]
    return rows + [
        report(
            source="burst" if step % 7 else "Burst",
            partition_date=date(2025, 9, 27 + step % 3),
            generated_at=datetime(2025, 9, 27, 23, 30)
            + timedelta(seconds=41 * (step // 2)),
            quality_score=85 + step % 16,
        )
        for step in range(140)
    ]


def build_edge_case_feeds() -> dict[str, list[dict]]:
    """Return the edge-case rows for every feed, keyed by feed name."""
    tracked = [
        ("AAA", "tech"),
        ("AAA", "ecommerce"),
        ("BBB", "ecommerce"),
        ("DDD", "tech"),
    ]
    tracked += [("EEE", "tech"), ("QUIET", "tech")]
    terms = [
        ("Computers", "BLENDER"),
        ("Computers", "x200 s"),
        ("Computers", "a!"),
        ("Toys", ".*"),
    ]
    offers = [
        ("ACME turbo blender x200 steel", "Computers", 20, REFERENCE_NOON),
        ("Acme Turbo Blender X200 Steel Pros", "Fashion", None, REFERENCE_NOON),
        ("Acme Turbo Blender X200 Steel", None, -1, DST_GAP_TIME),
        ("搅拌机", "Computers", 5, None),
        (" ", "Computers", 0, REFERENCE_NOON),
    ]
    earnings = [
        ("AAA", 0, 1, NAN),
        ("AAA", 0, 2, 1),
        ("AAA", 9, 0, 2),
        ("ZZZ", 1, 0, INFINITY),
    ]
    ratings = [
        ("AAA", REFERENCE_NOON, None, "up"),
        ("AAA", REFERENCE_NOON, "Unknown", None),
        ("AAA", REFERENCE_NOON, "acme", "up"),
        ("AAA", REFERENCE_NOON + MICROSECOND, "Later", "down"),
        ("BBB", REFERENCE_NOON - timedelta(days=60), "", "main"),
        ("BBB", None, "Timeless", "init"),
        ("ZZZ", None, None, None),
    ]
    return {
        "raw_products": _products(),
        "raw_stock_data": _quotes(),
        "search_responses": _responses(),
        "company_info": _fetches(),
        "price_bars": _bars(),
        "landed_records": _landed(),
        "quality_log": _reports(),
        "search_terms": [
            {"category": category, "term": term} for category, term in terms
        ],
        "tracked_symbols": [
            {
                "symbol": symbol,
                "watchlist": watchlist,
                "company_name": f"{symbol} {watchlist}",
            }
            for symbol, watchlist in tracked
        ],
        "scraped_products": [
            {
                "id": f"S{n}",
                "source": "site",
                "created_at": REFERENCE_NOON + timedelta(days=1, seconds=18),
            }
            | {
                "title": title,
                "category": category,
                "price": price,
                "scraped_at": scraped_at,
            }
            for n, (title, category, price, scraped_at) in enumerate(offers)
        ],
        "earnings_dates": [
            {"symbol": symbol, "fetched_at": REFERENCE_NOON - timedelta(days=age)}
            | {"entry_no": entry_no, "eps_estimate": estimate}
            for symbol, age, entry_no, estimate in earnings * 2
        ],
        "analyst_ratings": [
            {
                "symbol": symbol,
                "rated_at": rated_at,
                "firm": firm,
                "action": action,
                "fetched_at": REFERENCE_NOON,
            }
            for symbol, rated_at, firm, action in ratings * 2
        ],
    }
