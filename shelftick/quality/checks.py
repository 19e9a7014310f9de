"""Built-in validation rules for product listings and stock quotes."""

from __future__ import annotations

from dataclasses import replace

from shelftick.functions.text import has_text_sql, sql_list, sql_text
from shelftick.quality.own_rules import safe_divide, sql_rule
from shelftick.quality.rules import Rule, RuleSet, Severity

# Accepted currency codes and categories.
KNOWN_CURRENCIES = ("USD", "EUR", "GBP", "CAD", "AUD", "JPY", "CNY")
KNOWN_CATEGORIES = (
    "Electronics",
    "Computers",
    "Cell Phones",
    "Video Games",
    "Home & Garden",
    "Fashion",
    "Sports",
    "Automotive",
)

# Thresholds for range and freshness checks.
LOWEST_PRICE, HIGHEST_PRICE = "0.01", "100000"
MAX_DAILY_CHANGE_PERCENT = 50
MAX_RECORD_AGE = "INTERVAL 24 HOURS"
CLOCK_SKEW = "INTERVAL 5 MINUTES"

# Reference times for timestamp checks: the load time, or midnight at the end of the partition date.
LOAD_TIME_COLUMN = "created_at"
DAY_END = "CAST(date_add(partition_date, 1) AS timestamp_ntz)"

# Regex patterns for identifiers and HTML tags. Identifiers may have one trailing newline.
ITEM_ID_PATTERN = r"\A[a-zA-Z0-9_-]+\n?\z"
SYMBOL_PATTERN = r"\A[A-Z]{1,5}\n?\z"
TAG_PATTERN = r"<[^>]+>"

# Issue messages, as `format_string` templates. Users and alerts match on the exact text.
MESSAGE_TEMPLATES = {
    "required": "Required field '%s' is missing or empty",
    "string_type": "Field '%s' should be a string",
    "string_length": "Field '%s' length (%d) outside range %d-%d",
    "alphanumeric": (
        "Field '%s' should contain only alphanumeric characters, hyphens, and underscores"
    ),
    "no_html": "Field '%s' contains HTML tags",
    "positive_number": "Field '%s' must be a positive number",
    "numeric_type": "Field '%s' must be a valid number",
    "high_price": "Price $%,.2f seems unusually high",
    "low_price": "Price $%.2f seems unusually low",
    "currency_code": "Unknown currency code: %s",
    "known_category": "Category '%s' not in known categories list",
    "datetime_type": "Field '%s' must be a datetime object",
    "recent_timestamp": "Timestamp is more than 24 hours old",
    "future_timestamp": "Timestamp is in the future",
    "stock_symbol": "Stock symbol '%s' format may be invalid",
    "reasonable_change": "Daily change of %.2f%% seems extreme",
    "positive_integer": "Field '%s' must be a positive integer",
    "integer_type": "Field '%s' must be a valid integer",
}


def format_message_sql(template: str, *values: object) -> str:
    """Return SQL that formats a `MESSAGE_TEMPLATES` entry with the SQL expressions in `values`."""
    return f"format_string({', '.join(map(str, [sql_text(MESSAGE_TEMPLATES[template]), *values]))})"


def _round_two_decimals(field: str) -> str:
    return f"double(bround({field}, 2))"


def field_rule(field: str, name: str, severity: Severity, condition: str) -> Rule:
    """Build a rule whose message takes only the field name."""
    return Rule(
        field, name, severity, condition, format_message_sql(name, sql_text(field))
    )


def value_rule(field: str, name: str, severity: Severity, condition: str) -> Rule:
    """Build a rule whose message takes only the field value."""
    return Rule(field, name, severity, condition, format_message_sql(name, field))


def _validity_rule(field: str, name: str, severity: Severity, condition: str) -> Rule:
    """Build a row validity rule. These filter every scan, so `condition` must be null-safe."""
    return replace(field_rule(field, name, severity, condition), never_null=True)


def required(field: str) -> Rule:
    """Require a numeric or timestamp field to be non-null."""
    return _validity_rule(field, "required", Severity.CRITICAL, f"{field} IS NOT NULL")


def required_text(field: str) -> Rule:
    """Require a string field to be non-null and non-blank."""
    return _validity_rule(field, "required", Severity.CRITICAL, has_text_sql(field))


def length_between(field: str, min_length: int, max_length: int) -> Rule:
    """Check that a string's length, in code points, is within the inclusive bounds."""
    condition = f"length({field}) BETWEEN {min_length} AND {max_length}"
    message = format_message_sql(
        "string_length", sql_text(field), f"length({field})", min_length, max_length
    )
    return Rule(field, "string_length", Severity.WARNING, condition, message)


def alphanumeric(field: str) -> Rule:
    """Check that an identifier contains only letters, digits, hyphens and underscores."""
    condition = f"{field} RLIKE r'{ITEM_ID_PATTERN}'"
    return field_rule(field, "alphanumeric", Severity.WARNING, condition)


def no_html(field: str) -> Rule:
    """Check that a string contains no HTML tags."""
    condition = f"NOT (contains({field}, '>') AND {field} RLIKE r'{TAG_PATTERN}')"
    return field_rule(field, "no_html", Severity.WARNING, condition)


def positive_number(field: str) -> Rule:
    """Require a number, if present, to be greater than zero."""
    return _validity_rule(
        field, "positive_number", Severity.ERROR, f"{field} IS NULL OR {field} > 0"
    )


def positive_integer(field: str) -> Rule:
    """Require a count, if present, to be non-negative. Zero is valid, e.g. a day with no trades."""
    return _validity_rule(
        field, "positive_integer", Severity.ERROR, f"{field} IS NULL OR {field} >= 0"
    )


def reasonable_price(field: str) -> Rule:
    """Check that a price is between `LOWEST_PRICE` and `HIGHEST_PRICE`."""
    condition = f"{field} BETWEEN {LOWEST_PRICE} AND {HIGHEST_PRICE}"
    high_msg = format_message_sql("high_price", _round_two_decimals(field))
    low_msg = format_message_sql("low_price", _round_two_decimals(field))
    message = f"IF({field} > {HIGHEST_PRICE}, {high_msg}, {low_msg})"
    return Rule(field, "reasonable_price", Severity.WARNING, condition, message)


def reasonable_change(field: str) -> Rule:
    """Check that a stock's absolute daily change is at most `MAX_DAILY_CHANGE_PERCENT`."""
    condition = f"abs({field}) <= {MAX_DAILY_CHANGE_PERCENT}"
    message = format_message_sql("reasonable_change", _round_two_decimals(field))
    return Rule(field, "reasonable_change", Severity.WARNING, condition, message)


def currency_code(field: str) -> Rule:
    """Check that a currency code is known (case-insensitive). Exact matches skip the regex."""
    pattern = rf"(?iu)\A({'|'.join(KNOWN_CURRENCIES)})\z"
    condition = (
        f"{field} IN ({sql_list(KNOWN_CURRENCIES)}) OR {field} RLIKE r'{pattern}'"
    )
    return value_rule(field, "currency_code", Severity.WARNING, condition)


def known_category(field: str) -> Rule:
    """Check that a category exactly matches one of `KNOWN_CATEGORIES`."""
    condition = f"{field} IN ({sql_list(KNOWN_CATEGORIES)})"
    return value_rule(field, "known_category", Severity.INFO, condition)


def stock_symbol(field: str) -> Rule:
    """Check that a ticker symbol is one to five uppercase letters."""
    return value_rule(
        field, "stock_symbol", Severity.WARNING, f"{field} RLIKE r'{SYMBOL_PATTERN}'"
    )


def recent(field: str, clock: str = LOAD_TIME_COLUMN) -> Rule:
    """Check freshness as of `clock`, which defaults to load time to keep reruns deterministic."""
    condition = f"{field} >= {clock} - {MAX_RECORD_AGE}"
    return Rule(
        field,
        "recent_timestamp",
        Severity.WARNING,
        condition,
        format_message_sql("recent_timestamp"),
    )


def not_in_future(field: str, clock: str = LOAD_TIME_COLUMN) -> Rule:
    """Check that a timestamp is not after `clock` (default: load time), allowing for clock skew."""
    condition = f"{field} <= {clock} + {CLOCK_SKEW}"
    return Rule(
        field,
        "future_timestamp",
        Severity.WARNING,
        condition,
        format_message_sql("future_timestamp"),
    )


def with_day_end_reference(rules: RuleSet) -> RuleSet:
    """Return `rules` with the built-in timestamp checks using `DAY_END` instead of load time."""
    replacements = {
        check(rule.field): check(rule.field, DAY_END)
        for rule in rules.rules
        for check in (recent, not_in_future)
    }
    return replace(
        rules, rules=tuple(replacements.get(rule, rule) for rule in rules.rules)
    )


PRODUCT_RULES = RuleSet(
    source="product_data",
    row_id="record_id",
    entity="item_id",
    rules=(
        required_text("item_id"),
        length_between("item_id", 1, 50),
        alphanumeric("item_id"),
        required_text("title"),
        length_between("title", 1, 200),
        no_html("title"),
        required("price"),
        positive_number("price"),
        reasonable_price("price"),
        required_text("currency"),
        currency_code("currency"),
        required_text("category"),
        known_category("category"),
        length_between("seller", 1, 80),
        length_between("location", 0, 100),
        required("collected_at"),
        recent("collected_at"),
        not_in_future("collected_at"),
    ),
)

STOCK_RULES = RuleSet(
    source="stock_data",
    row_id="quote_id",
    entity="symbol",
    rules=(
        required_text("symbol"),
        stock_symbol("symbol"),
        required("current_price"),
        positive_number("current_price"),
        required_text("currency"),
        currency_code("currency"),
        reasonable_change("day_change_percent"),
        positive_integer("volume"),
        positive_number("market_cap"),
        required("collected_at"),
        recent("collected_at"),
    ),
)

RULES_BY_DATA_TYPE = {"product": PRODUCT_RULES, "stock": STOCK_RULES}


def get_rules(data_type: str, *extra_rules: Rule) -> RuleSet:
    """Return the rules for `product` or `stock` records, with `extra_rules` appended."""
    if data_type not in RULES_BY_DATA_TYPE:
        raise ValueError(f"Unknown data type: {data_type}")
    return RULES_BY_DATA_TYPE[data_type].with_rules(*extra_rules)


# Optional cross-field rules for product listings.
SHIPPING_ABOVE_PRICE = Rule(
    field="shipping_cost",
    name="shipping_above_price",
    severity=Severity.WARNING,
    holds="shipping_cost <= price",
    message="format_string('Shipping of %s exceeds the price of %s', shipping_cost, price)",
)
WATCH_RATIO = sql_rule(
    field="watch_count",
    name="watch_ratio",
    severity=Severity.INFO,
    holds="{ratio} <= 0.25",
    message="format_string('%d watchers are many for %d views', watch_count, view_count)",
    ratio=safe_divide("watch_count", "view_count"),
)
OPTIONAL_PRODUCT_RULES = (SHIPPING_ABOVE_PRICE, WATCH_RATIO)
