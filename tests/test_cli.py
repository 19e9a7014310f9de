from __future__ import annotations

import pytest

from shelftick import Warehouse
from shelftick.cli import main
from shelftick.storage import tables
from tests.rows import (
    REFERENCE_NOON,
    make_bar_row,
    make_fetch_row,
    item,
    make_time_columns,
    product,
    quote,
    report,
    response,
    write_feeds,
)


@pytest.fixture
def folders(tmp_path) -> tuple[list[str], list[str]]:
    """Write sample feeds and return CLI args for the feeds, and for the warehouse and current time."""
    scraped_product = {
        "id": "S1",
        "source": "site",
        "title": "Lamp",
        "price": 3,
        "scraped_at": REFERENCE_NOON,
    }
    feeds_dir = write_feeds(
        tmp_path / "feeds",
        raw_products=[product(**make_time_columns(60)), product(), product(price=0)],
        raw_stock_data=[quote()],
        search_responses=[response(item()), response(item(), **make_time_columns(1))],
        company_info=[make_fetch_row()],
        price_bars=[make_bar_row(1, 10)],
        quality_log=[report()],
        scraped_products=[scraped_product],
        tracked_symbols=[
            {"symbol": "AAA", "watchlist": "tech", "company_name": "Triple A"}
        ],
    )
    return ["--feeds", str(feeds_dir)], [
        "--warehouse",
        str(tmp_path / "tables"),
        "--now",
        "2025-10-31",
    ]


def count(spark, warehouse_args: list[str], table) -> int:
    return Warehouse(spark, warehouse_args[1]).read(table).count()


def test_query_does_not_overwrite_existing_output(spark, folders, tmp_path):
    command = [
        "query",
        "market_overview",
        *folders[0],
        "--output",
        str(tmp_path / "result"),
    ]
    assert main(command, spark) == 0
    assert spark.read.parquet(command[-1]).count() == 2
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(command, spark)


def test_query_applies_now_and_set_options(spark, folders, capsys):
    def count_printed_bars(*options: str) -> int:
        main(["query", "historical_bars", *folders[0], *options], spark)
        return capsys.readouterr().out.count("AAA")

    assert count_printed_bars("--now", "2026-01-01") == 0
    assert (
        count_printed_bars(
            "--now", "2026-01-01", "--set", "period=1y", "symbols=AAA,ZZZ"
        )
        == 1
    )
    with pytest.raises(ValueError, match="no settings"):
        main(["query", "market_overview", *folders[0], "--now", "2026-01-01"], spark)
