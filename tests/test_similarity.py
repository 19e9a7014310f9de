"""Tests of the similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pytest
from shelftick.listings.current import get_current_listings
from shelftick.pricing import queries
from shelftick.sql_twins import load_sql_equivalent
from tests.compare import assert_matches_sql
from tests.rows import REFERENCE_NOON, product, write_feeds


def extract_trigrams(text: str) -> set[str]:
    return {
        f"  {word} "[i : i + 3] for word in text.split() for i in range(len(word) + 1)
    }


@pytest.fixture(scope="module")
def wordings() -> list[str]:
    """Generate texts with few distinct words to skew buckets, plus tiny, long and similar ones."""
    rng = random.Random(1)
    vocab = ["".join(rng.choices("abcde01", k=rng.randint(1, 7))) for _ in range(16)]
    texts = [" ".join(rng.sample(vocab, rng.randint(1, 8))) for _ in range(700)]
    large_vocab = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(1500)
    ]
    texts += [" ".join(large_vocab[start : start + 1000]) for start in (0, 100, 480)]
    texts += [f"the very same long product title {number}" for number in range(80)]
    return [*texts, "a", "a", "b", "a b", "aa"]


def create_texts_df(spark, texts):
    rows = [(n.to_bytes(2), text, n % 3, n % 5 == 0) for n, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "key binary, wording string, shelf int, new boolean"
    )


def collect_decoded_pairs(pairs_df) -> list[tuple]:
    return [
        (int.from_bytes(a), int.from_bytes(b), similarity)
        for a, b, similarity in pairs_df.collect()
    ]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write skewed feeds where one title's sellers and one block's listings exceed the tile size."""
    title = "Acme Turbo Blender X200 Steel"
    rows = [product(title=title, seller=f"s{n}", price=5 + n % 40) for n in range(505)]
    rows += [
        product(title=f"{title} v{n % 4}", seller=f"s{n}", price=n)
        for n in range(495, 520)
    ]
    rows += [
        product(title="Relisted Garden Hose", price=1 + n % 9) for n in range(1100)
    ]
    rows += [
        product(title="relisted garden hoses", seller=f"s{n}") for n in (1, 510, 900)
    ]
    offer = {
        "id": "S1",
        "source": "site",
        "title": title,
        "category": "Electronics",
        "price": 4,
    }
    offers = [{**offer, "created_at": REFERENCE_NOON}]
    feeds_dir = tmp_path_factory.mktemp("crowded")
    return write_feeds(feeds_dir, raw_products=rows, scraped_products=offers)


@pytest.mark.parametrize("name", ["product_groups", "scraped_price_match"])
def test_queries_match_sql_on_skewed_titles(spark, crowded_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, str(crowded_dir)),
        load_sql_equivalent(name),
        crowded_dir,
    )
