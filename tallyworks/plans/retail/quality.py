"""Data quality rules for sales, for use with `tallyworks.operators.rules`."""

from tallyworks.operators.rules import Rule
from tallyworks.plans.retail.sales import MARKETS

SALE_RULES = {
    "order_id": Rule("unlimited"),
    "category": Rule(
        "regex", regex_pattern="[A-Z][a-z]+( [A-Z][a-z]+)*+", is_optional=True
    ),
    "country": Rule("allowlist", allowed_values=MARKETS),
    "price": Rule("range", min_value=10, max_value=100),
    "quantity": Rule("range", min_value=1, max_value=4, default_value=1),
    "ts": Rule("unlimited"),
}
